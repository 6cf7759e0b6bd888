WITH stats AS (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count AS load_count_daily,
         play_count AS play_count_daily, hours_watched AS total_watch_time_hrs_daily,
         CAST(round(CAST(CAST(CAST(play_count AS DOUBLE) / nullif(load_count, 0) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE) AS play_rate
  FROM daily_stats),
audience AS (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, count(*) AS events,
         count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS avg_watched
  FROM play_events GROUP BY 1, 2)
SELECT s.media_id, s.date, s.load_count_daily, s.play_count_daily, a.visitors AS visitor_count_daily,
       s.play_rate, s.total_watch_time_hrs_daily, a.avg_watched AS avg_watched_percent_daily
FROM stats s LEFT JOIN audience a ON s.media_id = a.media_id AND s.date = a.date
