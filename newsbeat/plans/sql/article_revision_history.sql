WITH starts AS (
    SELECT *,
        row(abstract, lead_paragraph, head_main, pub_date, coalesce(keyword_values, [])) AS body
    FROM message_rows WHERE _id IS NOT NULL
    QUALIFY body IS DISTINCT FROM
        lag(body) OVER (PARTITION BY _id ORDER BY appended_at, partition_no, msg_offset)
)
SELECT _id, (row_number() OVER sent)::INT AS version_no, appended_at AS valid_from,
    lead(appended_at) OVER sent AS valid_to, head_main, pub_date, relativity
FROM starts
WINDOW sent AS (PARTITION BY _id ORDER BY appended_at, partition_no, msg_offset)
