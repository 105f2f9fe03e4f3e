SELECT _id, count(*) AS sightings, min(polled_at) AS first_polled_at,
    min(age_seconds) AS least_age_seconds,
    if(min(age_seconds) IS NULL, 'bad_date', 'too_old') AS reason
FROM poll_rows
WHERE _id IS NOT NULL
GROUP BY _id
HAVING count(*) FILTER (age_seconds <= 1800) = 0
