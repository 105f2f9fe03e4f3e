SELECT _id, head_main, pub_date, relativity,
    min(mode) OVER (PARTITION BY _id) AS inserted_by, mode AS written_by
FROM (
    SELECT *, if(origin = 'poll', 'live', origin) AS mode
    FROM stored_documents WHERE origin IN ('archive', 'poll')
)
QUALIFY mode = max(mode) OVER (PARTITION BY _id)
