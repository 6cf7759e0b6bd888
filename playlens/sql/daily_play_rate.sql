SELECT media_id, date, load_count_daily, play_count_daily, total_watch_time_hrs_daily, play_rate FROM (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count AS load_count_daily,
         play_count AS play_count_daily, hours_watched AS total_watch_time_hrs_daily,
         CAST(round(CAST(CAST(CAST(play_count AS DOUBLE) / nullif(load_count, 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS play_rate
  FROM daily_stats) s
