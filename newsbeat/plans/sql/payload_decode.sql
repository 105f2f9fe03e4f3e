SELECT partition_no, msg_offset, text FROM message_texts
