WITH d AS (
  SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count, play_count FROM daily_stats WHERE CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
days AS (SELECT DISTINCT media_id, date FROM d)
SELECT k.media_id, k.date, CAST(sum(d.load_count) AS BIGINT) AS loads_7d, CAST(sum(d.play_count) AS BIGINT) AS plays_7d,
       CAST(sum(d.play_count) AS DOUBLE) / nullif(sum(d.load_count), 0) AS play_rate_7d
FROM days k JOIN d ON d.media_id = k.media_id AND d.date BETWEEN CAST(k.date - INTERVAL 6 DAY AS DATE) AND k.date
GROUP BY k.media_id, k.date
