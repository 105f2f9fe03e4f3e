SELECT partition_no, msg_offset, status, _id, pub_date_text, pub_date FROM parsed_messages
