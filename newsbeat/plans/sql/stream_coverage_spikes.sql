WITH daily AS (
    SELECT term, (appended_at AT TIME ZONE 'UTC')::DATE AS arrival_day,
        count(DISTINCT _id) AS articles
    FROM (
        SELECT _id, appended_at, unnest(regexp_extract_all(
            lower(concat(text, ' ', array_to_string(keyword_values, ' '))), '[^\t-\r ]+'
        )) AS term
        FROM message_rows
    )
    JOIN topic_terms USING (term)
    GROUP BY ALL
)
SELECT *, coalesce(sum(articles) OVER (
    PARTITION BY term ORDER BY arrival_day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), 0) / 7 AS baseline
FROM daily
QUALIFY articles >= 3 AND articles >= 2 * baseline
