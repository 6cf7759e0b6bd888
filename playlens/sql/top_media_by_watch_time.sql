WITH media AS (
  SELECT media_id, title, duration_secs, created_at, CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
  FROM (
    SELECT hashed_id AS media_id, name AS title, duration AS duration_secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) AS created_at,
           row_number() OVER (PARTITION BY hashed_id ORDER BY coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) DESC NULLS LAST,
                              name DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM media_meta) m
  WHERE rn = 1),
hrs AS (SELECT media_id, sum(hours_watched) AS watch_hrs FROM daily_stats GROUP BY media_id HAVING sum(hours_watched) IS NOT NULL),
ranked AS (
  SELECT m.channel, h.media_id, m.title, h.watch_hrs,
         row_number() OVER (PARTITION BY m.channel ORDER BY h.watch_hrs DESC, h.media_id ASC) AS rank
  FROM hrs h JOIN media m ON h.media_id = m.media_id)
SELECT channel, CAST(rank AS INTEGER) AS rank, media_id, title, watch_hrs FROM ranked WHERE rank <= 10
