SELECT partition_no, msg_offset, octet_length(value)::INT AS n_bytes, text
FROM message_texts
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (appended_at < TIMESTAMPTZ '2022-01-01 00:00:00Z')
        OVER (PARTITION BY partition_no),
    true
)
