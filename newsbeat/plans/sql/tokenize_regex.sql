SELECT _id, regexp_extract_all(text, '\w+') AS tokens FROM article_rows
