SELECT row_number() OVER (ORDER BY batch_month) AS commit_no, batch_month,
    count(*) FILTER (write_no = 1) AS inserted, count(*) FILTER (write_no > 1) AS replaced
FROM batch_writes
GROUP BY batch_month
