SELECT * EXCLUDE (origin) FROM stored_documents WHERE origin = 'archive'
