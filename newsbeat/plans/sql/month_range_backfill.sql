SELECT archive_year, archive_month, fetch_id, doc_index, _id, pub_date
FROM archive_rows
WHERE year_month BETWEEN 202111 AND 202202
