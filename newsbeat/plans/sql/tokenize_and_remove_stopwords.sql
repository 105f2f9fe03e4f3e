SELECT _id, tokens, [t FOR t IN tokens IF t NOT IN stopped] AS cleaned
FROM (
    SELECT _id, regexp_replace(text, '[\t-\r ]+$', '') AS trimmed,
        if(trimmed = '', [], regexp_split_to_array(trimmed, '[\t-\r ]')) AS tokens,
        (SELECT list(word) FROM stop_words) AS stopped
    FROM article_rows
)
