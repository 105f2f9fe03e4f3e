WITH gaps AS (
    SELECT *,
        epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER (
            PARTITION BY keyword ORDER BY appended_at
        ) > 86400000000 AS starts_spell
    FROM keyword_mentions
),
spells AS (
    SELECT *,
        count(*) FILTER (starts_spell) OVER (PARTITION BY keyword ORDER BY appended_at) AS spell
    FROM gaps
)
SELECT keyword, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS mentions
FROM spells
GROUP BY keyword, spell
