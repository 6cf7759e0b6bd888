SELECT country, count(*) AS events, count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS avg_watched,
       count(*) / (SELECT count(*) FROM play_events) AS share_of_events
FROM play_events GROUP BY country
