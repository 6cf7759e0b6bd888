WITH requests AS (
  SELECT run_at, media_id, dataset, min(window_start) AS ws, max(window_end) AS we,
         bool_or(outcome = 'failed' OR (outcome = 'ok' AND NOT coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false))) AS failed
  FROM api_responses WHERE dataset IN ('stats_by_date', 'events') GROUP BY ALL),
days AS (
  SELECT media_id, dataset, unnest(generate_series(min(ws), max(we), INTERVAL 1 DAY))::DATE AS day
  FROM requests GROUP BY media_id, dataset),
missing AS (
  SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM requests r WHERE r.media_id = d.media_id AND r.dataset = d.dataset AND NOT r.failed
      AND d.day BETWEEN r.ws AND r.we AND r.run_at::DATE > d.day)),
gaps AS (
  SELECT media_id, dataset, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days
  FROM (SELECT *, day - row_number() OVER (PARTITION BY media_id, dataset ORDER BY day)::INT AS island FROM missing) m
  GROUP BY media_id, dataset, island)
SELECT media_id, dataset, gap_start, gap_end, days,
       (SELECT count(*) FROM requests r WHERE r.media_id = g.media_id AND r.dataset = g.dataset AND r.failed
          AND r.ws <= g.gap_end AND r.we >= g.gap_start) AS failed_requests
FROM gaps g
