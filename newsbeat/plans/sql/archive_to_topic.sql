SELECT fetch_id, doc_index, doc ->> '_id' AS _id, doc ->> 'pub_date' AS pub_date_text,
    doc::VARCHAR AS value
FROM response_docs
WHERE origin = 'archive' AND year_month BETWEEN 202201 AND 202203
