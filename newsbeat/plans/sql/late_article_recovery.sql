SELECT * EXCLUDE (origin), origin
FROM stored_documents
WHERE origin IN ('log', 'recovery')
QUALIFY row_number() OVER (
    PARTITION BY _id
    ORDER BY pub_date DESC, abstract DESC, lead_paragraph DESC, head_main DESC, origin
) = 1
