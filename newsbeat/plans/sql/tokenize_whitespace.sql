SELECT _id, keyword_index,
    if(trimmed = '', [], regexp_split_to_array(trimmed, '[\t-\r ]')) AS tokens
FROM (
    SELECT *, regexp_replace(lower(concat(text, ' ', keyword_value)), '[\t-\r ]+$', '') AS trimmed
    FROM article_pairs
)
