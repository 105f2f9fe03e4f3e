SELECT date_trunc('hour', pub_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS messages, count(*) FILTER (relativity >= 0.4) AS relevant,
    avg(relativity) AS mean_score, max(relativity) AS top_score
FROM message_rows
WHERE n_keywords > 0 AND pub_date IS NOT NULL
GROUP BY ALL
