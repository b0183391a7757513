WITH grains AS (
    SELECT *, unnest(['5m', '1h', '1d']) AS grain, to_minutes(unnest([5, 60, 1440])) AS width FROM silver_ticks
)
SELECT
    grain,
    time_bucket(width, event_time) AS window_start,
    time_bucket(width, event_time) + width AS window_end,
    symbol,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price,
    sum(price * volume) / sum(volume) AS vwap,
    avg(ask - bid) AS avg_spread,
    max($delay) AS max_event_delay_seconds
FROM grains
GROUP BY ALL
