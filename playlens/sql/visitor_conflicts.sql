SELECT visitor_key, events, ips, locations, devices FROM (
  SELECT visitor_key, count(*) AS events, count(DISTINCT ip) AS ips,
         count(DISTINCT struct_pack(c := country, r := region, t := city)) AS locations,
         count(DISTINCT struct_pack(n := user_agent_details IS NULL, d := user_agent_details)) AS devices
  FROM play_events WHERE visitor_key IS NOT NULL GROUP BY visitor_key) v
WHERE ips > 1 OR locations > 1 OR devices > 1
