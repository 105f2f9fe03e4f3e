SELECT CASE grouping(section_name, pub_month) WHEN 0 THEN 'month' WHEN 1 THEN 'section'
            ELSE 'total' END AS grain,
    section_name, pub_month, count(*) AS articles,
    count(*) FILTER (relativity >= 0.4) AS relevant, avg(relativity) AS mean_score
FROM (
    SELECT *, date_trunc('month', pub_date AT TIME ZONE 'UTC')::DATE AS pub_month
    FROM article_rows WHERE _id IS NOT NULL AND n_keywords > 0
    QUALIFY row_number() OVER (
        PARTITION BY _id ORDER BY pub_date DESC, relativity DESC, section_name DESC
    ) = 1
)
GROUP BY ROLLUP (section_name, pub_month)
HAVING count(*) > 0
