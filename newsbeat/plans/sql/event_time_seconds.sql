SELECT _id, pub_date, date_trunc('second', pub_date) AS "timestamp" FROM articles
