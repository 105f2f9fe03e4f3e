SELECT _id, head_main, keyword_index, keyword_value, matched_terms,
    len(matched_terms) / 5 AS coverage
FROM (
    SELECT *,
        [t FOR t IN ['russia', 'putin', 'nato', 'war', 'ukraine'] IF t IN tokens] AS matched_terms
    FROM article_pairs
)
