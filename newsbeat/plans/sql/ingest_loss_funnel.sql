SELECT (m.appended_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
    CASE WHEN doc IS NULL THEN 'unreadable' WHEN n_keywords = 0 THEN 'no_keywords'
         WHEN pub_date IS NULL THEN 'no_date' WHEN _id IS NULL THEN 'no_id'
         WHEN relativity = 0 THEN 'zero_score' ELSE 'scored' END AS outcome,
    count(*) AS messages, count(DISTINCT _id) AS articles
FROM topic_messages m LEFT JOIN message_rows USING (partition_no, msg_offset)
GROUP BY ALL
