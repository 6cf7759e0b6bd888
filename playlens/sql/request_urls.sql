SELECT run_at, media_id, dataset, page,
  CASE dataset
    WHEN 'metadata' THEN '/v1/medias/' || media_id || '.json'
    WHEN 'stats_by_date' THEN '/v1/stats/medias/' || media_id || '/by_date.json?start_date=' || strftime(ws, '%Y-%m-%d') || '&end_date=' || strftime(we, '%Y-%m-%d')
    WHEN 'events' THEN '/v1/stats/events.json?media_id=' || media_id || '&start_date=' || strftime(ws, '%Y-%m-%d') || '&end_date=' || strftime(we, '%Y-%m-%d') || '&per_page=100&page=' || CAST(page AS VARCHAR)
  END AS request
FROM (SELECT run_at, media_id, dataset, page, min(window_start) AS ws, max(window_end) AS we
      FROM api_responses GROUP BY run_at, media_id, dataset, page) p
