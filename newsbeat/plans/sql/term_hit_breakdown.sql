WITH field_texts AS (
    SELECT _id, unnest(['abstract', 'lead_paragraph', 'headline', 'keywords']) AS field,
        lower(unnest([abstract, lead_paragraph, head_main, array_to_string(keyword_values, ' ')]))
            AS field_text
    FROM article_rows
),
per_article AS (
    SELECT term, field, _id,
        bool_or(term IN regexp_extract_all(field_text, '[^\t-\r ]+')) AS as_token,
        bool_or(term IN regexp_extract_all(field_text, '\w+')) AS as_word
    FROM (SELECT *, unnest((SELECT list(term) FROM topic_terms)) AS term FROM field_texts)
    GROUP BY ALL
)
SELECT term, field, count(_id) FILTER (as_token) AS "matched",
    count(_id) FILTER (as_word AND NOT as_token) AS hidden
FROM per_article
GROUP BY ALL
