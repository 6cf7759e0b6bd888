WITH trimmed AS (SELECT *, regexp_replace(received_at, '^\s+|\s+$', '', 'g') AS t FROM play_events),
timed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)) END,
                     CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(t AS DATE)::TIMESTAMP END) AS instant,
         try_cast(regexp_extract(t, '^(\d{4}-\d{1,2}-\d{1,2})([T ]|$)', 1) AS DATE) AS day,
         CASE WHEN isnan(percent_viewed) THEN NULL ELSE percent_viewed END AS share
  FROM trimmed)
SELECT event_key, media_id, visitor_key AS visitor_id, instant AS received_at, day AS date,
       share AS watched_percent_visitor, embed_url AS url
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY share DESC NULLS LAST, instant DESC, media_id DESC,
                               visitor_key DESC NULLS LAST, embed_url DESC NULLS LAST, day DESC) AS rn
  FROM timed WHERE media_id IS NOT NULL AND instant IS NOT NULL) e
WHERE rn = 1
