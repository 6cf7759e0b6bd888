WITH t AS (
  SELECT hashed_id, list_sort(list(DISTINCT name)) AS titles, count(DISTINCT name) AS title_count
  FROM media_meta WHERE name IS NOT NULL GROUP BY hashed_id HAVING count(DISTINCT name) >= 2),
r AS (SELECT hashed_id, count(*) AS rows FROM media_meta GROUP BY 1)
SELECT t.hashed_id, t.title_count, t.titles, r.rows FROM t JOIN r USING (hashed_id)
