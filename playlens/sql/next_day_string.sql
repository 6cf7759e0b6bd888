SELECT committed_at, last_date, CASE WHEN regexp_replace(coalesce(last_date, ')coalesce(last_date, '), '^\s+|\s+$', '', 'g') = '' THEN 'blank' WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') AND try_cast(regexp_replace(last_date, '^\s+|\s+$', '', 'g') AS DATE) IS NOT NULL THEN 'ok' ELSE 'corrupt' END AS status,
       strftime(CASE WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(last_date, '^\s+|\s+$', '', 'g') AS DATE) END + INTERVAL 1 DAY, '%Y-%m-%d') AS next_start
FROM ingest_cursor
