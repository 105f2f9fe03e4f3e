SELECT any_value(_id) AS _id, any_value(pub_date) AS pub_date, any_value(relativity) AS plain_score,
    ((200 * sum(word_hits) + 5 * count(*)) // (10 * count(*))) / 100 AS regex_score
FROM (
    SELECT *, len(list_intersect(
        regexp_extract_all(lower(concat(text, ' ', keyword_value)), '\w+'),
        ['russia', 'putin', 'nato', 'war', 'ukraine']
    )) AS word_hits
    FROM article_pairs
)
GROUP BY row_no
