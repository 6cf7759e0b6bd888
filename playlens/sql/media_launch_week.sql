WITH media AS (
  SELECT media_id, title, duration_secs, created_at, CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
  FROM (
    SELECT hashed_id AS media_id, name AS title, duration AS duration_secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) AS created_at,
           row_number() OVER (PARTITION BY hashed_id ORDER BY coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) DESC NULLS LAST,
                              name DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM media_meta) m
  WHERE rn = 1),
l AS (SELECT media_id, title, channel, CAST(created_at AS DATE) AS upload_day FROM media WHERE created_at IS NOT NULL),
e AS (SELECT e.media_id, count(*) AS events, count(DISTINCT e.visitor_key) AS visitors, avg(e.percent_viewed) AS avg_watched
      FROM play_events e JOIN l ON e.media_id = l.media_id
      WHERE CASE WHEN regexp_full_match(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END BETWEEN l.upload_day AND CAST(l.upload_day + INTERVAL 6 DAY AS DATE)
      GROUP BY e.media_id)
SELECT l.media_id, l.title, l.channel, l.upload_day, coalesce(e.events, 0) AS events,
       coalesce(e.visitors, 0) AS visitors, e.avg_watched
FROM l LEFT JOIN e ON l.media_id = e.media_id
