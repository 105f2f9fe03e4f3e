SELECT _id, keyword_index, keyword_value FROM article_pairs
