SELECT media_id, CASE WHEN regexp_full_match(substr(received_at, 1, 10), '\d{4}-\d{2}-\d{2}') AND try_cast(substr(received_at, 1, 10) AS DATE) IS NOT NULL THEN substr(received_at, 1, 10) END AS bucket, count(*) AS events,
       count(DISTINCT event_key) AS distinct_event_keys,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at
FROM play_events GROUP BY 1, 2
