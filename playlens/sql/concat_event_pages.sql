SELECT response_id, run_at, media_id, page, CAST(pos AS INTEGER) AS position,
       json_extract_string(rec, '$.event_key') AS event_key, json_extract_string(rec, '$.received_at') AS received_at,
       json_extract_string(rec, '$.visitor_key') AS visitor_key, CAST(json_extract(rec, '$.percent_viewed') AS DOUBLE) AS percent_viewed
FROM (
  SELECT r.*, unnest(from_json(body, '["JSON"]')) AS rec, unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS pos
  FROM api_responses r
  WHERE dataset = 'events' AND outcome = 'ok' AND CASE WHEN coalesce(json_valid(body), FALSE) THEN json_type(body) = 'ARRAY' ELSE FALSE END) x
