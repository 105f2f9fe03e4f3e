SELECT _id, batch_month, head_main, pub_date, relativity FROM batch_writes WHERE write_no = 1
