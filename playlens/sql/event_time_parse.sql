SELECT event_key, received_at, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END AS ts, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date,
       substr(received_at, 1, 10) AS prefix
FROM play_events
