WITH url_counts AS (
  SELECT media_id, embed_url, count(*) AS events FROM play_events WHERE media_id IS NOT NULL
  GROUP BY media_id, embed_url),
top_url AS (
  SELECT media_id, embed_url, events FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY events DESC, embed_url ASC NULLS LAST) AS rn
    FROM url_counts) u WHERE rn = 1),
maxes AS (SELECT media_id, max(events) AS mx, count(*) FILTER (WHERE TRUE) AS n FROM url_counts GROUP BY media_id),
at_max AS (SELECT u.media_id, count(*) AS k FROM url_counts u JOIN maxes x ON u.media_id = x.media_id AND u.events = x.mx GROUP BY u.media_id)
SELECT t.media_id, t.embed_url, t.events, a.k > 1 AS tied
FROM top_url t JOIN at_max a ON t.media_id = a.media_id
