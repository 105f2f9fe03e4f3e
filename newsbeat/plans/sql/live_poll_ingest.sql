SELECT poll_id, doc_index, _id, pub_date, doc::VARCHAR AS value
FROM poll_rows
WHERE age_seconds <= 1800
