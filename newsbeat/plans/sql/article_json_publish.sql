SELECT _id, headline['main'] AS head_main, pub_date AS pub_date_text,
    len(keywords)::INT AS n_keywords, value
FROM encoded_articles
