SELECT archive_year, archive_month, coalesce(status, 'missing') AS status,
    count(fetch_id) AS responses,
    sum(if(status = 'ok', try(json_array_length(body, '$.response.docs')), 0))::BIGINT AS docs
FROM (
    SELECT year(m)::INT AS archive_year, month(m)::INT AS archive_month
    FROM generate_series(DATE '2021-10-01', DATE '2022-04-01', INTERVAL 1 MONTH) AS months(m)
)
LEFT JOIN (FROM responses WHERE origin = 'archive') USING (archive_year, archive_month)
GROUP BY ALL
