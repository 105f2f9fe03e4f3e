SELECT poll_id, doc_index, _id, pub_date, polled_at FROM poll_rows WHERE age_seconds <= 1800
