SELECT DISTINCT article_id, change_id, changed_at, full_document.*
FROM collection_changes
WHERE article_id IS NOT NULL AND operation_type IN ('insert', 'replace', 'delete')
QUALIFY change_id = max(change_id) OVER (PARTITION BY article_id) AND operation_type <> 'delete'
