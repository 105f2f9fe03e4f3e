SELECT poll_id, doc_index, pub_date_text, pub_date FROM poll_rows
