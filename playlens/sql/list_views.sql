SELECT unnest(['dim_media', 'dim_visitor', 'fact_visitor_events', 'fact_media_engagement_daily']) AS view_name
FROM (SELECT count(*) FROM media_meta) m
