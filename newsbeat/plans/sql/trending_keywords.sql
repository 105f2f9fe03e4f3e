WITH weekly AS (
    SELECT week_start, keyword, count(*) AS articles,
        coalesce(sum(count(*)) OVER (
            PARTITION BY keyword ORDER BY week_start
            RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
        ), 0)::BIGINT AS prior_articles
    FROM article_tags JOIN (
        SELECT _id, date_trunc('week', min(pub_date) AT TIME ZONE 'UTC')::DATE AS week_start
        FROM articles WHERE pub_date IS NOT NULL GROUP BY _id
    ) USING (_id)
    GROUP BY week_start, keyword
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, articles DESC, keyword))::INT
        AS place,
    keyword, articles, prior_articles, growth
FROM (SELECT *, 4 * articles / (prior_articles + 4) AS growth FROM weekly WHERE articles >= 2)
QUALIFY place <= 10
