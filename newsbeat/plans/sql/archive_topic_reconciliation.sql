WITH archived AS (
    SELECT _id, count(*) AS copies, last(
        row(abstract, lead_paragraph, head_main, pub_date) ORDER BY fetched_at, fetch_id, doc_index
    ) AS latest
    FROM archive_rows WHERE _id IS NOT NULL GROUP BY _id
),
sent AS (
    SELECT _id, count(*) AS copies, last(
        row(abstract, lead_paragraph, head_main, pub_date)
        ORDER BY appended_at, partition_no, msg_offset
    ) AS latest
    FROM message_rows WHERE _id IS NOT NULL GROUP BY _id
)
SELECT _id, coalesce(a.copies, 0) AS archive_copies, coalesce(s.copies, 0) AS topic_copies,
    CASE WHEN s.copies IS NULL THEN 'archive_only' WHEN a.copies IS NULL THEN 'topic_only'
         WHEN a.latest IS NOT DISTINCT FROM s.latest THEN 'same' ELSE 'differs' END AS status
FROM archived a FULL JOIN sent s USING (_id)
