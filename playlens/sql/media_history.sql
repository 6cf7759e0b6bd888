WITH pages AS (
  SELECT *, CASE WHEN dataset = 'metadata' AND outcome = 'ok' AND json_valid(body) THEN body::JSON END AS j FROM api_responses),
states AS (
  SELECT media_id, run_at, j->>'name' AS title, (j->>'duration')::DOUBLE AS duration_secs, j->>'created' AS created,
         j->>'description' AS description
  FROM pages WHERE json_type(j) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY media_id, run_at ORDER BY fetched_at DESC, response_id DESC) = 1),
marked AS (
  SELECT *, coalesce((title, duration_secs, created, description) IS DISTINCT FROM
                     lag((title, duration_secs, created, description)) OVER (PARTITION BY media_id ORDER BY run_at), true) AS changed
  FROM states),
numbered AS (SELECT *, sum(changed::INT) OVER (PARTITION BY media_id ORDER BY run_at)::BIGINT AS version FROM marked),
versions AS (
  SELECT * EXCLUDE (run_at, changed), min(run_at) AS valid_from, count(*) AS runs FROM numbered GROUP BY ALL)
SELECT media_id, version, title, duration_secs, created, description,
       CASE WHEN contains(upper(title), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(title), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel,
       valid_from, lead(valid_from) OVER (PARTITION BY media_id ORDER BY version) AS valid_to, runs
FROM versions
