WITH media AS (
  SELECT media_id, title, duration_secs, created_at, CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
  FROM (
    SELECT hashed_id AS media_id, name AS title, duration AS duration_secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) AS created_at,
           row_number() OVER (PARTITION BY hashed_id ORDER BY coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) DESC NULLS LAST,
                              name DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM media_meta) m
  WHERE rn = 1),
stats AS (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count AS load_count_daily,
         play_count AS play_count_daily, hours_watched AS total_watch_time_hrs_daily,
         CAST(round(CAST(CAST(CAST(play_count AS DOUBLE) / nullif(load_count, 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS play_rate
  FROM daily_stats)
SELECT m.channel, count(DISTINCT s.date) AS active_days,
       CAST(sum(s.play_count_daily) AS BIGINT) AS total_plays,
       CAST(sum(s.load_count_daily) AS BIGINT) AS total_loads,
       CAST(round(CAST(CAST(avg(s.play_rate) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS avg_play_rate,
       CAST(round(CAST(CAST(sum(s.total_watch_time_hrs_daily) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS total_watch_hrs
FROM stats s JOIN media m ON s.media_id = m.media_id
GROUP BY m.channel
