SELECT row_number() OVER (ORDER BY batch_month) - 1 AS batch_no,
    max(max(event_time)) OVER (
        ORDER BY batch_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 60 SECONDS AS watermark,
    count(n_keywords) AS articles,
    count(n_keywords) - count(pub_date) AS undated,
    count(*) FILTER (event_time <= m.watermark) AS late
FROM (
    SELECT DISTINCT date_trunc('month', appended_at AT TIME ZONE 'UTC')::DATE AS batch_month
    FROM topic_messages
)
LEFT JOIN watermarked_messages m USING (batch_month)
GROUP BY batch_month
