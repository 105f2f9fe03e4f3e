SELECT window_start, keyword, count(*) AS mentions
FROM (
    SELECT keyword,
        to_timestamp((floor(epoch(appended_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM keyword_mentions
)
GROUP BY ALL
HAVING mentions >= 3
