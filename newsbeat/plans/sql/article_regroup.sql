SELECT _id, abstract, lead_paragraph, head_main, pub_date,
    date_trunc('second', pub_date) AS "timestamp", count(*) AS n_keywords
FROM article_pairs
GROUP BY ALL
