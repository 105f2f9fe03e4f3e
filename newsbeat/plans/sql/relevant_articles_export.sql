SELECT _id, coalesce(strftime(pub_date AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS pub_month,
    pub_date, head_main, web_url, relativity
FROM article_rows
WHERE _id IS NOT NULL AND relativity >= 0.4
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY relativity DESC, pub_date DESC, head_main DESC, web_url DESC
) = 1
