SELECT partition_no, msg_offset, _id, pub_date, watermark,
    if(pub_date IS NULL, 'undated', 'late') AS reason
FROM watermarked_messages
WHERE pub_date IS NULL OR event_time <= watermark
