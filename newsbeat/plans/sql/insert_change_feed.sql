SELECT DISTINCT change_id, article_id, changed_at, full_document.*
FROM collection_changes
WHERE operation_type = 'insert'
