SELECT e.media_id, count(*) AS events, min(CASE WHEN regexp_full_match(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END) AS first_date,
       max(CASE WHEN regexp_full_match(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(e.received_at, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END) AS last_date,
       e.media_id IS NOT NULL AND e.media_id IN (SELECT media_id FROM daily_stats WHERE media_id IS NOT NULL) AS in_stats
FROM play_events e
WHERE e.media_id IS NULL OR e.media_id NOT IN (SELECT hashed_id FROM media_meta WHERE hashed_id IS NOT NULL)
GROUP BY e.media_id
