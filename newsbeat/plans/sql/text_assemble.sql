SELECT _id, keyword_index, lower(concat(text, ' ', keyword_value)) AS text FROM article_pairs
