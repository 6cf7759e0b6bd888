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
  FROM paged GROUP BY run_at, media_id, dataset),
good AS (
  SELECT p.* FROM paged p JOIN requests q USING (run_at, media_id, dataset)
  WHERE NOT q.failed AND p.outcome = 'ok' AND NOT p.page_failed),
records AS (
  SELECT run_at, media_id, dataset, window_start, window_end, body AS payload,
         coalesce(CASE WHEN regexp_full_match(substr(json_extract_string(body, '$.created'), 1, 10), '\d{4}-\d{2}-\d{2}') AND try_cast(substr(json_extract_string(body, '$.created'), 1, 10) AS DATE) IS NOT NULL THEN substr(json_extract_string(body, '$.created'), 1, 10) END, strftime(window_end, '%Y-%m-%d')) AS date
  FROM good WHERE dataset = 'metadata'
  UNION ALL
  SELECT run_at, media_id, dataset, window_start, window_end, payload,
         CASE WHEN dataset = 'events' THEN CASE WHEN regexp_full_match(substr(json_extract_string(payload, '$.received_at'), 1, 10), '\d{4}-\d{2}-\d{2}') AND try_cast(substr(json_extract_string(payload, '$.received_at'), 1, 10) AS DATE) IS NOT NULL THEN substr(json_extract_string(payload, '$.received_at'), 1, 10) END
              ELSE CASE WHEN regexp_full_match(json_extract_string(payload, '$.date'), '\d{4}-\d{2}-\d{2}') AND try_cast(json_extract_string(payload, '$.date') AS DATE) IS NOT NULL THEN json_extract_string(payload, '$.date') END END AS date
  FROM (SELECT g.*, unnest(from_json(g.body, '["JSON"]')) AS payload FROM good g WHERE g.dataset <> 'metadata') a),
winners AS (
  SELECT dataset, media_id, date, max(run_at) AS run_at FROM records GROUP BY dataset, media_id, date),
final AS (
  SELECT r.* FROM records r JOIN winners w
    ON r.dataset = w.dataset AND r.media_id = w.media_id AND r.date IS NOT DISTINCT FROM w.date AND r.run_at = w.run_at),
per_request AS (
  SELECT run_at, media_id, dataset, count(*) AS records, count(DISTINCT coalesce(date, '<null>')) AS partitions
  FROM records GROUP BY run_at, media_id, dataset),
runs AS (SELECT run_at, NOT bool_or(failed) AS committed FROM requests GROUP BY run_at)
SELECT q.run_at, q.media_id, q.dataset, q.pages, q.failed, coalesce(p.records, 0) AS records,
       coalesce(p.partitions, 0) AS partitions, r.committed
FROM requests q LEFT JOIN per_request p USING (run_at, media_id, dataset) JOIN runs r USING (run_at)
