WITH both_scores AS (
    SELECT _id, any_value(relativity) AS old_score,
        ((200 * sum(new_hits) + 5 * count(*)) // (10 * count(*))) / 100 AS new_score
    FROM (
        SELECT *, len(list_intersect(
            tokens, ['russia', 'ukraine', 'sanctions', 'refugees', 'ceasefire']
        )) AS new_hits
        FROM article_pairs WHERE _id IS NOT NULL
    )
    GROUP BY _id, row_no
),
kept AS (
    SELECT _id, max(old_score) FILTER (old_score >= 0.2) AS old_score,
        max(new_score) FILTER (new_score >= 0.2) AS new_score
    FROM both_scores GROUP BY _id
)
SELECT *,
    CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete'
         WHEN old_score <> new_score THEN 'update' ELSE 'keep' END AS action
FROM kept
WHERE coalesce(old_score, new_score) IS NOT NULL
