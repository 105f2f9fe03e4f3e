WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY arrival_month) AS total
    FROM (
        SELECT doc, appended_at,
            date_trunc('month', appended_at AT TIME ZONE 'UTC')::DATE AS arrival_month
        FROM message_texts WHERE doc IS NOT NULL
    )
)
SELECT arrival_month, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS messages, count(*) / any_value(total) AS share, min(appended_at) AS first_seen,
    field IN ('_id', 'abstract', 'web_url', 'lead_paragraph', 'source', 'headline', 'keywords',
              'pub_date', 'section_name', 'subsection_name', 'type_of_material') AS declared
FROM (
    SELECT *, json_type(doc, '/' || field) AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects)
)
GROUP BY ALL
