SELECT * EXCLUDE (origin, polled_at, poll_id) FROM scored_versions WHERE origin = 'table'
