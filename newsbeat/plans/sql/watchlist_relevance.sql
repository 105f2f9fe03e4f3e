WITH row_scores AS (
    SELECT watchlist_id, _id,
        ((200 * count(*) + n_terms * n_keywords) // (2 * n_terms * n_keywords)) / 100 AS score
    FROM (SELECT row_no, _id, n_keywords, unnest(list_distinct(tokens)) AS term FROM article_pairs)
    JOIN watchlist_terms USING (term)
    WHERE term NOT IN (FROM stop_words) AND _id IS NOT NULL
    GROUP BY watchlist_id, row_no, _id, n_terms, n_keywords
    UNION ALL
    SELECT unnest((SELECT list(watchlist_id) FROM clean_watchlists WHERE threshold <= 0)), _id, 0
    FROM best_scores
)
SELECT watchlist_id, _id, max(score) AS relativity
FROM row_scores JOIN clean_watchlists USING (watchlist_id)
WHERE score >= threshold
GROUP BY ALL
