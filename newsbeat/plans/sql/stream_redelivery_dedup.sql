SELECT partition_no, msg_offset, appended_at, _id, head_main
FROM message_rows
WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY appended_at, partition_no, msg_offset) = 1
