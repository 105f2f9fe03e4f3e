SELECT pub_month, token, count(*) AS approx_count,
    (sum(count(*)) OVER (PARTITION BY pub_month))::BIGINT AS month_tokens
FROM (
    SELECT date_trunc('month', pub_date AT TIME ZONE 'UTC')::DATE AS pub_month,
        unnest(regexp_extract_all(text, '[^\t-\r ]+')) AS token
    FROM article_rows WHERE pub_date IS NOT NULL
)
WHERE token NOT IN (FROM stop_words)
GROUP BY pub_month, token
QUALIFY 1000 * approx_count >= month_tokens
