WITH densities AS (
    SELECT row_no, keyword_index, avg((token IN (FROM topic_terms))::INT) AS density
    FROM (SELECT row_no, keyword_index, unnest(tokens) AS token FROM article_pairs)
    WHERE token NOT IN (FROM stop_words)
    GROUP BY ALL
)
SELECT _id, pub_date, count(*)::INT AS n_keywords, avg(coalesce(density, 0)) AS custom_score
FROM article_pairs LEFT JOIN densities USING (row_no, keyword_index)
GROUP BY row_no, _id, pub_date
