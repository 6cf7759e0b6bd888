SELECT plays, count(*) AS visitors, CAST(sum(plays) AS BIGINT) AS events
FROM (SELECT visitor_key, count(*) AS plays FROM play_events WHERE visitor_key IS NOT NULL GROUP BY 1) v
GROUP BY plays
