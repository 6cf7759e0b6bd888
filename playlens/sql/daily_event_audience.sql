WITH audience AS (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, count(*) AS events,
         count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS avg_watched
  FROM play_events GROUP BY 1, 2)
SELECT media_id, date, events, visitors, avg_watched FROM audience
