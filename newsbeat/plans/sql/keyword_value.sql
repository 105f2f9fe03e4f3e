SELECT _id, keyword_values FROM article_rows
