SELECT hashed_id, name, duration, created, created_at, copies FROM (
  SELECT hashed_id, name, duration, created, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END AS created_at,
         count(*) OVER (PARTITION BY hashed_id) AS copies,
         row_number() OVER (PARTITION BY hashed_id ORDER BY CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END DESC NULLS LAST,
                            name DESC NULLS LAST, duration DESC NULLS LAST, created DESC NULLS LAST) AS rn
  FROM media_meta) m
WHERE rn = 1
