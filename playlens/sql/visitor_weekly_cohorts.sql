WITH vd AS (
  SELECT DISTINCT visitor_key, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date FROM play_events
  WHERE visitor_key IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
wk AS (SELECT DISTINCT visitor_key, CAST(date_trunc('week', date) AS DATE) AS week FROM vd),
c AS (SELECT visitor_key, min(week) AS cohort_week FROM wk GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((wk.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, sz.cohort_size,
       count(*) AS active_visitors, count(*) / sz.cohort_size AS retention
FROM wk JOIN c USING (visitor_key) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, 2, sz.cohort_size
