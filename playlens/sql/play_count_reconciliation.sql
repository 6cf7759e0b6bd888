WITH sd AS (SELECT media_id, CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date, load_count, play_count, hours_watched FROM daily_stats
  WHERE media_id IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
ed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END AS date FROM play_events
  WHERE media_id IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END IS NOT NULL),
a AS (SELECT media_id, date, CAST(sum(play_count) AS BIGINT) AS api_plays FROM sd GROUP BY 1, 2),
e AS (SELECT media_id, date, count(*) AS event_rows, count(DISTINCT event_key) AS event_keys FROM ed GROUP BY 1, 2)
SELECT a.media_id, a.date, a.api_plays, coalesce(e.event_rows, 0) AS event_rows, coalesce(e.event_keys, 0) AS event_keys,
       a.api_plays - coalesce(e.event_keys, 0) AS diff
FROM a LEFT JOIN e ON a.media_id = e.media_id AND a.date = e.date
