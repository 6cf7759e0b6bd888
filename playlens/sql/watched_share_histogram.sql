WITH c AS (
  SELECT media_id, CASE WHEN percent_viewed >= 1.0 THEN 10 ELSE CAST(trunc(percent_viewed * 10.0) AS INTEGER) END AS bin
  FROM play_events WHERE media_id IS NOT NULL AND percent_viewed IS NOT NULL)
SELECT media_id, bin, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY media_id) AS share
FROM c GROUP BY media_id, bin
