SELECT (pub_date AT TIME ZONE 'UTC')::DATE AS pub_day,
    (row_number() OVER (PARTITION BY pub_day ORDER BY relativity DESC, pub_date, _id))::INT
        AS place,
    _id, pub_date, relativity
FROM best_scores
WHERE pub_date IS NOT NULL AND relativity > 0
QUALIFY place <= 5
