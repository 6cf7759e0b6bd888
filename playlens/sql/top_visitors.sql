WITH per AS (
  SELECT visitor_key, count(*) AS events, count(DISTINCT media_id) AS media FROM play_events
  WHERE visitor_key IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, visitor_key ASC) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, visitor_key, events, media, events / (SELECT count(*) FROM play_events) AS share
FROM r WHERE rank <= 100
