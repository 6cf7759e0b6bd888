WITH sd AS (SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count, play_count, hours_watched FROM daily_stats
  WHERE media_id IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
ed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date FROM play_events
  WHERE media_id IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
s AS (SELECT media_id, date, count(*) AS stats_rows FROM sd GROUP BY 1, 2),
e AS (SELECT media_id, date, count(*) AS event_rows FROM ed GROUP BY 1, 2)
SELECT coalesce(s.media_id, e.media_id) AS media_id, coalesce(s.date, e.date) AS date,
       CASE WHEN e.event_rows IS NULL THEN 'stats_only' ELSE 'events_only' END AS side,
       coalesce(s.stats_rows, 0) AS stats_rows, coalesce(e.event_rows, 0) AS event_rows
FROM s FULL OUTER JOIN e ON s.media_id = e.media_id AND s.date = e.date
WHERE s.stats_rows IS NULL OR e.event_rows IS NULL
