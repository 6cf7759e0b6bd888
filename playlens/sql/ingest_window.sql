WITH latest AS (
  SELECT committed_at, last_date, CASE WHEN regexp_replace(coalesce(last_date, ')coalesce(last_date, '), '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') AND try_cast(regexp_replace(last_date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL THEN 'ok' ELSE 'corrupt' END AS status, CASE WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(last_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM ingest_cursor ORDER BY committed_at DESC LIMIT 1),
start AS (
  SELECT CASE WHEN l.status IS NULL OR l.status = 'blank' THEN DATE '2026-03-06'
              WHEN l.status = 'ok' THEN CAST(l.day + INTERVAL 1 DAY AS DATE)
              ELSE CAST(error('corrupt ingest cursor') AS DATE) END AS start_date,
         coalesce(l.status <> 'blank', FALSE) AS from_cursor,
         CASE WHEN l.status <> 'blank' THEN l.committed_at END AS cursor_committed_at
  FROM (SELECT 1 AS one) o LEFT JOIN latest l ON TRUE)
SELECT start_date AS window_start, DATE '2026-03-30' AS window_end,
       CAST(DATE '2026-03-30' - start_date + 1 AS BIGINT) AS days
FROM start WHERE start_date <= DATE '2026-03-30'
