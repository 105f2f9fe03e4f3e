SELECT _id, abstract, lead_paragraph, head_main, pub_date, relativity, batch_month AS last_batch,
    writes
FROM batch_writes
WHERE write_no = writes
