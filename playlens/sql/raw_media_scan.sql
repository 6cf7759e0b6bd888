SELECT hashed_id, name, duration, created FROM media_meta
