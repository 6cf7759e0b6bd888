WITH media AS (
  SELECT media_id, title, duration_secs, created_at, CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
  FROM (
    SELECT hashed_id AS media_id, name AS title, duration AS duration_secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) AS created_at,
           row_number() OVER (PARTITION BY hashed_id ORDER BY coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) DESC NULLS LAST,
                              name DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM media_meta) m
  WHERE rn = 1)
SELECT e.media_id, e.event_key, e.visitor_key AS visitor_id, CASE WHEN regexp_full_match(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(e.received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(e.received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END AS received_at,
       CASE WHEN regexp_full_match(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, e.percent_viewed AS watched_percent_visitor, e.embed_url AS url,
       CAST(round(CAST(CAST(e.percent_viewed * m.duration_secs / 3600.0 AS VARCHAR) AS DECIMAL(38,20)), 6) AS DOUBLE) AS total_watch_time_hrs_visitor
FROM play_events e LEFT JOIN media m ON e.media_id = m.media_id
