SELECT CAST(hour(ts) AS INTEGER) AS hour_utc, count(*) AS events, count(DISTINCT visitor_key) AS visitors,
       avg(percent_viewed) AS avg_watched
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END AS ts FROM play_events) e WHERE ts IS NOT NULL GROUP BY 1
