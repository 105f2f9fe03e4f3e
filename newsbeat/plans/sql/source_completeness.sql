SELECT source, type_of_material, count(*) AS n_rows,
    count(*) - count(_id) AS no_id,
    count(*) - count(pub_date) AS no_date,
    count(*) FILTER (n_keywords = 0) AS no_keywords,
    count(*) - count(abstract || lead_paragraph || head_main) AS null_text,
    count(*) FILTER (list_count(keyword_values) < n_keywords) AS null_keyword,
    count(_id) - count(DISTINCT _id) AS extra_copies
FROM article_rows
GROUP BY ALL
