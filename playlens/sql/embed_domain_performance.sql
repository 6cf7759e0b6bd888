SELECT site, count(*) AS events, count(DISTINCT embed_url) AS pages,
       count(DISTINCT media_id) AS media, count(DISTINCT visitor_key) AS visitors, avg(percent_viewed) AS avg_watched
FROM (SELECT *, nullif(lower(regexp_extract(embed_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)), '') AS site
      FROM play_events) e
GROUP BY site
