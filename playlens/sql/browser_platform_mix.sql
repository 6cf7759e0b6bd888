SELECT user_agent_details.browser AS browser, user_agent_details.platform AS platform, count(*) AS events,
       count(DISTINCT visitor_key) AS visitors, count(*) FILTER (WHERE user_agent_details.mobile) AS mobile_events,
       count(*) / (SELECT count(*) FROM play_events) AS share
FROM play_events GROUP BY 1, 2
