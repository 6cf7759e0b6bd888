SELECT media_id, date, load_count, play_count, hours_watched FROM daily_stats
WHERE media_id IN (SELECT media_id FROM tracked_media)
  AND (CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '(?s)\d{4}-\d{1,2}-\d{1,2}([T ].*)?') THEN try_cast(regexp_extract(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{1,2}-\d{1,2})', 1) AS DATE) END) BETWEEN DATE '2026-02-01' AND DATE '2026-02-14'
