SELECT *, sum(relevant) OVER past_week / sum(articles) OVER past_week AS share_7d
FROM (
    SELECT (pub_date AT TIME ZONE 'UTC')::DATE AS pub_day, count(*) AS articles,
        count(*) FILTER (relativity >= 0.4) AS relevant, avg(relativity) AS mean_score
    FROM best_scores WHERE pub_date IS NOT NULL GROUP BY ALL
)
WINDOW past_week AS (ORDER BY pub_day RANGE INTERVAL 6 DAYS PRECEDING)
