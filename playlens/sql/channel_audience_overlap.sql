WITH media AS (
  SELECT media_id, title, duration_secs, created_at, CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel
  FROM (
    SELECT hashed_id AS media_id, name AS title, duration AS duration_secs,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) AS created_at,
           row_number() OVER (PARTITION BY hashed_id ORDER BY coalesce(CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(created, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(created, '^\s+|\s+$', '', 'g') ELSE regexp_replace(created, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END, CASE WHEN regexp_full_match(regexp_replace(created, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(regexp_replace(created, '^\s+|\s+$', '', 'g') AS DATE)::TIMESTAMP END) DESC NULLS LAST,
                              name DESC NULLS LAST, duration DESC NULLS LAST) AS rn
    FROM media_meta) m
  WHERE rn = 1),
pc AS (SELECT e.visitor_key, m.channel, count(*) AS n FROM play_events e JOIN media m ON e.media_id = m.media_id
       WHERE e.visitor_key IS NOT NULL GROUP BY 1, 2),
pv AS (SELECT visitor_key, array_to_string(list_sort(list(channel)), '+') AS channels, sum(n) AS n FROM pc GROUP BY 1)
SELECT channels, count(*) AS visitors, CAST(sum(n) AS BIGINT) AS events FROM pv GROUP BY channels
