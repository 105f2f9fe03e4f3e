SELECT _id, keyword_index,
    len(list_intersect(tokens, ['russia', 'putin', 'nato', 'war', 'ukraine'])) / 5 AS coverage
FROM article_pairs
