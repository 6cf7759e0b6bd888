SELECT embed_url, count(*) AS events, count(DISTINCT media_id) AS media,
       count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS avg_watched
FROM play_events GROUP BY embed_url
