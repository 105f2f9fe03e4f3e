WITH kinds AS (
    SELECT *, count(*) FILTER (is_on) OVER () AS n_on,
        greatest(count(*) FILTER (NOT is_on) OVER (), 1) AS n_off
    FROM (
        SELECT _id, count(*) FILTER (word IN (FROM topic_terms)) >= 2 AS is_on
        FROM current_articles LEFT JOIN article_words USING (_id) GROUP BY _id
    )
),
candidates AS (
    SELECT word, n_on, n_off, count(*) FILTER (is_on) AS on_topic,
        count(*) FILTER (NOT is_on) AS off_topic
    FROM article_words JOIN kinds USING (_id)
    WHERE word NOT IN (FROM stop_words) AND word NOT IN (FROM topic_terms)
    GROUP BY ALL HAVING on_topic >= 3
)
SELECT (row_number() OVER (ORDER BY on_topic * n_off - off_topic * n_on DESC, word))::INT AS place,
    word, on_topic, off_topic, on_topic / n_on - off_topic / n_off AS gap
FROM candidates
QUALIFY place <= 50
