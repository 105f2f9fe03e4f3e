WITH changes AS (
    SELECT DISTINCT change_id, operation_type, changed_at, article_id, full_document.head_main,
        full_document.keywords,
        coalesce(change_id < (
            SELECT min(change_id) FROM collection_changes
            WHERE changed_at >= TIMESTAMPTZ '2022-03-01 00:00:00Z'
        ), true) AS is_old
    FROM collection_changes
)
SELECT * EXCLUDE (is_old) FROM changes WHERE NOT is_old
UNION ALL
SELECT * EXCLUDE (is_old) FROM changes
WHERE is_old AND article_id IS NOT NULL AND operation_type IN ('insert', 'replace', 'delete')
QUALIFY change_id = max(change_id) OVER (PARTITION BY article_id) AND operation_type <> 'delete'
