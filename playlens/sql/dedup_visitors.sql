SELECT visitor_key, event_key, received_at, ip, country, region, city, user_agent_details, events FROM (
  SELECT *, count(*) OVER (PARTITION BY visitor_key) AS events,
         row_number() OVER (PARTITION BY visitor_key ORDER BY CASE WHEN regexp_full_match(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(regexp_replace(received_at, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(received_at, '^\s+|\s+$', '', 'g') ELSE regexp_replace(received_at, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ)) END DESC NULLS LAST,
                            event_key DESC NULLS LAST, received_at DESC NULLS LAST, ip DESC NULLS LAST,
                            country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST,
                            user_agent_details.browser DESC NULLS LAST, user_agent_details.platform DESC NULLS LAST,
                            user_agent_details.mobile DESC NULLS LAST) AS rn
  FROM play_events) v
WHERE rn = 1
