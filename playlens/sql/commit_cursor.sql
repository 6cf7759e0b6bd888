WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_at, media_id, dataset, page ORDER BY response_id) AS rn
    FROM api_responses) r WHERE rn = 1),
paged AS (
  SELECT *, outcome = 'failed' OR (outcome = 'ok' AND NOT 
      CASE WHEN NOT coalesce(json_valid(body), FALSE) THEN FALSE
           WHEN dataset = 'metadata' THEN json_type(body) = 'OBJECT'
           ELSE json_type(body) = 'ARRAY' END) AS page_failed
  FROM pages),
requests AS (
  SELECT run_at, media_id, dataset, min(window_start) AS window_start, max(window_end) AS window_end,
         count(DISTINCT page) AS pages, bool_or(page_failed) AS failed
  FROM paged GROUP BY run_at, media_id, dataset)
SELECT run_at, min(window_start) AS window_start, max(window_end) AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE failed) AS failed_requests, count(*) FILTER (WHERE failed) = 0 AS commit,
       CASE WHEN count(*) FILTER (WHERE failed) = 0 THEN CAST(CAST(timezone('UTC', run_at) AS DATE) - INTERVAL 1 DAY AS DATE) END AS new_last_date
FROM requests GROUP BY run_at
