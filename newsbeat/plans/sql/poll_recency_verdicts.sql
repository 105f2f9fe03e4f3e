SELECT poll_id, doc_index, _id, pub_date, age_seconds,
    CASE WHEN pub_date IS NULL THEN 'bad_date' WHEN age_seconds < 0 THEN 'future'
         WHEN age_seconds <= 1800 THEN 'recent' ELSE 'stale' END AS verdict,
    verdict IN ('future', 'recent') AS forwarded
FROM poll_rows
