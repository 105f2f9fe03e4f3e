SELECT _id, keyword_index, [t FOR t IN tokens IF t NOT IN stopped] AS cleaned
FROM (SELECT *, (SELECT list(word) FROM stop_words) AS stopped FROM article_pairs)
