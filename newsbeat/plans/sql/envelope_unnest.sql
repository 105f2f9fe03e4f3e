SELECT fetch_id, doc_index, doc::VARCHAR AS value FROM response_docs WHERE origin = 'archive'
