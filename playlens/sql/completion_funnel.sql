SELECT media_id, count(percent_viewed) AS plays,
       count(*) FILTER (WHERE percent_viewed > 0) AS started,
       count(*) FILTER (WHERE percent_viewed >= 0.25) AS reached_25,
       count(*) FILTER (WHERE percent_viewed >= 0.5) AS reached_50,
       count(*) FILTER (WHERE percent_viewed >= 0.75) AS reached_75,
       count(*) FILTER (WHERE percent_viewed >= 1.0) AS reached_100
FROM play_events WHERE media_id IS NOT NULL GROUP BY media_id
