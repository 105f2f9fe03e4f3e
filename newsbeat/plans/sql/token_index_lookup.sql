SELECT _id, ((200 * sum(hits) + 5 * n_keywords) // (10 * n_keywords)) / 100 AS relativity
FROM token_postings
WHERE token IN ('russia', 'ukraine', 'sanctions', 'refugees', 'ceasefire')
GROUP BY _id, n_keywords
