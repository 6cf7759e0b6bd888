SELECT country, region, city, count(*) AS events, count(DISTINCT visitor_key) AS visitors,
       avg(percent_viewed) AS avg_watched
FROM play_events GROUP BY country, region, city
