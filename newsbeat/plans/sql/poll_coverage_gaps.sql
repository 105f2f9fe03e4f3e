SELECT archive_year, archive_month,
    lag(polled_at) OVER (PARTITION BY year_month ORDER BY polled_at) AS gap_start,
    polled_at - INTERVAL 1800 SECONDS AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM responses
WHERE origin = 'poll' AND status = 'ok'
QUALIFY gap_start < gap_end
