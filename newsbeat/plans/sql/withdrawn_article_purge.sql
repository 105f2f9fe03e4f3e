SELECT CASE origin WHEN 'table' THEN 'articles' WHEN 'log' THEN 'topic_messages'
        WHEN 'archive' THEN 'archive_responses' ELSE 'poll_snapshots' END AS table_name,
    _id, count(*) AS copies_before,
    count(*) FILTER (operation_type IS DISTINCT FROM 'delete') AS copies_after
FROM all_rows LEFT JOIN deciding_events ON article_id = _id
GROUP BY origin, _id
