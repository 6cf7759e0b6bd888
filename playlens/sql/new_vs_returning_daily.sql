WITH vd AS (
  SELECT DISTINCT visitor_key, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date FROM play_events
  WHERE visitor_key IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
f AS (SELECT visitor_key, min(date) AS first_day FROM vd GROUP BY 1)
SELECT vd.date, count(*) AS active_visitors, count(*) FILTER (WHERE f.first_day = vd.date) AS new_visitors,
       count(*) - count(*) FILTER (WHERE f.first_day = vd.date) AS returning_visitors
FROM vd JOIN f USING (visitor_key) GROUP BY vd.date
