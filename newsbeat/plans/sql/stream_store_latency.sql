SELECT partition_no, msg_offset, change_id, _id,
    (epoch_us(changed_at) - epoch_us(appended_at)) / 1e6 AS latency_seconds
FROM message_rows
LEFT JOIN (
    SELECT DISTINCT change_id, article_id, changed_at
    FROM collection_changes WHERE operation_type = 'insert'
) ON article_id = _id AND changed_at BETWEEN appended_at AND appended_at + INTERVAL 3600 SECONDS
WHERE _id IS NOT NULL
