WITH texts AS (
    SELECT *, len(words) AS length, avg(len(words)) OVER () AS mean_length, count(*) OVER () AS n
    FROM (SELECT _id, regexp_extract_all(text, '\w+') AS words FROM current_articles)
),
postings AS (
    SELECT _id, term, length, mean_length, n, count(*) AS f, count(*) OVER (PARTITION BY term) AS d
    FROM (SELECT *, unnest(words) AS term FROM texts)
    GROUP BY _id, term, length, mean_length, n
),
scores AS (
    SELECT watchlist_id, _id, sum(
        ln(1 + (n - d + 0.5) / (d + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM postings JOIN watchlist_terms USING (term)
    GROUP BY ALL
)
SELECT watchlist_id,
    (row_number() OVER (PARTITION BY watchlist_id ORDER BY round(score, 6) DESC, _id))::INT
        AS place,
    _id, score
FROM scores
QUALIFY place <= 20
