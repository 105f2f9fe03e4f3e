WITH target AS (
    SELECT _id, struct_pack(abstract, lead_paragraph, head_main, pub_date) AS held
    FROM current_articles
),
incoming AS (
    SELECT _id, struct_pack(abstract, lead_paragraph, head_main, pub_date) AS fetched
    FROM archive_rows WHERE _id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY fetched_at DESC, fetch_id DESC, doc_index DESC
    ) = 1
)
SELECT _id, unnest(coalesce(fetched, held)),
    CASE WHEN held IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
         WHEN held IS NOT DISTINCT FROM fetched THEN 'unchanged' ELSE 'updated' END AS action
FROM target FULL JOIN incoming USING (_id)
