WITH scores AS (
    SELECT watchlist_id, threshold, _id, appended_at, partition_no, msg_offset,
        ((200 * count(*) + n_terms * n_keywords) // (2 * n_terms * n_keywords)) / 100 AS score
    FROM (
        SELECT *, unnest(flatten([list_distinct(tokens) FOR tokens IN pair_tokens])) AS term
        FROM message_rows WHERE _id IS NOT NULL
    )
    JOIN watchlist_terms USING (term)
    WHERE term NOT IN (FROM stop_words)
    GROUP BY watchlist_id, threshold, _id, appended_at, partition_no, msg_offset,
        n_terms, n_keywords
)
SELECT watchlist_id, _id, appended_at AS alerted_at, score AS relativity
FROM scores
WHERE score > 0 AND score >= threshold
QUALIFY row_number() OVER (
    PARTITION BY watchlist_id, _id ORDER BY appended_at, partition_no, msg_offset
) = 1
