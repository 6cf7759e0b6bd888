WITH p AS (
  SELECT visitor_key, media_id, percent_viewed, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END AS ts FROM play_events
  WHERE visitor_key IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY visitor_key ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY visitor_key ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM p),
s AS (SELECT *, sum(brk) OVER (PARTITION BY visitor_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT visitor_key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT media_id) AS media, avg(percent_viewed) AS avg_watched
FROM s GROUP BY visitor_key, sid
