SELECT _id, abstract, lead_paragraph, head_main, keyword_values, pub_date FROM article_rows
