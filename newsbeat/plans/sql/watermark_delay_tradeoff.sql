WITH events AS (
    SELECT floor(epoch(pub_date)) AS event_time, floor(epoch(appended_at) / 3600) AS batch
    FROM message_rows WHERE n_keywords > 0 AND pub_date IS NOT NULL
),
lags AS (
    SELECT max(event_time) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - event_time AS behind
    FROM events
)
SELECT delay_seconds, count(*) AS messages, count(*) FILTER (behind >= delay_seconds) AS late,
    late / messages AS late_share
FROM (SELECT behind, unnest([60, 600, 3600, 21600, 86400, 604800]) AS delay_seconds FROM lags)
GROUP BY delay_seconds
