SELECT event_key, count(*) AS rows,
       count(DISTINCT struct_pack(a := event_key, b := media_id, c := visitor_key, d := received_at, e := percent_viewed,
             f := embed_url, g := ip, h := country, i := region, j := city, k := user_agent_details)) AS versions,
       count(DISTINCT struct_pack(a := event_key, b := media_id, c := visitor_key, d := received_at, e := percent_viewed,
             f := embed_url, g := ip, h := country, i := region, j := city, k := user_agent_details)) > 1 AS conflicting
FROM play_events GROUP BY event_key HAVING count(*) >= 2
