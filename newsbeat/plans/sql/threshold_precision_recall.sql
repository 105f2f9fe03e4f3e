WITH majority AS (
    SELECT article_id AS _id, avg(relevant::INT) > 0.5 AS label
    FROM relevance_labels GROUP BY article_id HAVING avg(relevant::INT) <> 0.5
),
counts AS (
    SELECT threshold_pct, count(*) FILTER (passes) AS kept,
        count(*) FILTER (passes AND label) AS true_pos,
        count(*) FILTER (passes AND NOT label) AS false_pos,
        count(*) FILTER (label AND NOT passes) AS false_neg
    FROM (
        SELECT *, relativity >= threshold_pct / 100 AS passes
        FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM best_scores)
    )
    LEFT JOIN majority USING (_id)
    GROUP BY threshold_pct
)
SELECT *, true_pos / nullif(true_pos + false_pos, 0) AS "precision",
    true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM counts
