SELECT media_id, embed_url, count(*) AS events FROM play_events
GROUP BY media_id, embed_url
ORDER BY media_id ASC NULLS LAST, events DESC, embed_url ASC NULLS LAST
