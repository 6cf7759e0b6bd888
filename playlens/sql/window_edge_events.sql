WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_at, media_id, dataset, page ORDER BY response_id) AS rn
    FROM api_responses WHERE dataset = 'events') r
  WHERE rn = 1 AND outcome = 'ok' AND CASE WHEN coalesce(json_valid(body), FALSE) THEN json_type(body) = 'ARRAY' ELSE FALSE END),
recs AS (
  SELECT run_at, media_id, window_start, window_end,
         CAST(CASE WHEN regexp_full_match(substr(json_extract_string(rec, '$.received_at'), 1, 10), '\d{4}-\d{2}-\d{2}') AND try_cast(substr(json_extract_string(rec, '$.received_at'), 1, 10) AS DATE) IS NOT NULL THEN substr(json_extract_string(rec, '$.received_at'), 1, 10) END AS DATE) AS day
  FROM (SELECT p.*, unnest(from_json(body, '["JSON"]')) AS rec FROM pages p) x),
agg AS (
  SELECT run_at, media_id,
         count(*) FILTER (WHERE day BETWEEN window_start AND window_end) AS in_window,
         count(*) FILTER (WHERE day < window_start) AS before_window,
         count(*) FILTER (WHERE day > window_end) AS after_window,
         count(*) FILTER (WHERE day IS NULL) AS no_date
  FROM recs GROUP BY run_at, media_id)
SELECT * FROM agg WHERE before_window + after_window + no_date > 0
