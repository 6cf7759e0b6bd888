SELECT hashed_id, name, CASE WHEN contains(upper(name), 'FACEBOOK') THEN 'Facebook' WHEN contains(upper(name), 'YOUTUBE') THEN 'YouTube' ELSE 'Unknown' END AS channel FROM media_meta
