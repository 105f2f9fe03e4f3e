WITH named AS (
    SELECT * FROM (
        SELECT _id, appended_at, partition_no, msg_offset, head_main,
            [k ->> 'value' FOR k IN json_extract(doc, '$.keywords[*]')
             IF (k ->> 'name') IN ('persons', 'organizations') AND (k ->> 'value') <> ''] AS names
        FROM message_rows WHERE _id IS NOT NULL
    )
    WHERE len(names) > 0
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY appended_at, partition_no, msg_offset) = 1
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY appended_at, partition_no, msg_offset) AS place FROM named
)
SELECT a._id, a.appended_at, a.head_main, count(b._id) = 0 AS new_story,
    arg_max(b._id, b.place) AS follows_id
FROM placed a
LEFT JOIN placed b ON b.place < a.place AND b.appended_at >= a.appended_at - INTERVAL 48 HOURS
    AND list_has_any(a.names, b.names)
GROUP BY ALL
