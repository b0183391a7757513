WITH quotes AS (
    SELECT
        symbol,
        ask - bid AS spread,
        event_time AS since,
        least(
            event_time + INTERVAL 5 MINUTE,
            lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time, sequence_number NULLS FIRST, event_id)
        ) AS until
    FROM silver_ticks
    WHERE 0 < bid AND bid <= ask
),
hours AS (SELECT *, date_trunc('hour', since) + to_hours(unnest([0, 1])) AS hour_start FROM quotes),
pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS stood
    FROM hours
)
SELECT symbol, hour_start, sum(stood)::BIGINT AS quoted_microseconds, sum(spread * stood) / sum(stood) AS weighted_spread
FROM pieces
WHERE stood > 0
GROUP BY ALL
