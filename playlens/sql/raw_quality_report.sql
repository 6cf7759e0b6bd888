SELECT 'media_meta' AS table_name, 'hashed_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hashed_id IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM media_meta
UNION ALL
SELECT 'media_meta' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM media_meta
UNION ALL
SELECT 'media_meta' AS table_name, 'duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM media_meta
UNION ALL
SELECT 'media_meta' AS table_name, 'created' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE created IS NOT NULL AND NOT coalesce(((regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') AND try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL) OR (CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL), FALSE)) AS BIGINT) AS invalid_values FROM media_meta
UNION ALL
SELECT 'media_meta' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE description IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM media_meta
UNION ALL
SELECT 'daily_stats' AS table_name, 'media_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE media_id IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM daily_stats
UNION ALL
SELECT 'daily_stats' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END) IS NOT NULL, FALSE)) AS BIGINT) AS invalid_values FROM daily_stats
UNION ALL
SELECT 'daily_stats' AS table_name, 'load_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE load_count IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE load_count IS NOT NULL AND NOT coalesce(load_count >= 0, FALSE)) AS BIGINT) AS invalid_values FROM daily_stats
UNION ALL
SELECT 'daily_stats' AS table_name, 'play_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE play_count IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE play_count IS NOT NULL AND NOT coalesce(play_count >= 0, FALSE)) AS BIGINT) AS invalid_values FROM daily_stats
UNION ALL
SELECT 'daily_stats' AS table_name, 'hours_watched' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hours_watched IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE hours_watched IS NOT NULL AND NOT coalesce(hours_watched >= 0, FALSE)) AS BIGINT) AS invalid_values FROM daily_stats
UNION ALL
SELECT 'play_events' AS table_name, 'event_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE event_key IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'media_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE media_id IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'visitor_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE visitor_key IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'received_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE received_at IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE received_at IS NOT NULL AND NOT coalesce(((regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') AND try_cast(regexp_replace(received_at, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL) OR (CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END) IS NOT NULL), FALSE)) AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'percent_viewed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE percent_viewed IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE percent_viewed IS NOT NULL AND NOT coalesce(percent_viewed BETWEEN 0 AND 1, FALSE)) AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'embed_url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE embed_url IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'ip' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ip IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
UNION ALL
SELECT 'play_events' AS table_name, 'user_agent_details' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_agent_details IS NULL) AS null_values,
       CAST(0 AS BIGINT) AS invalid_values FROM play_events
