WITH copies AS (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM silver_ticks)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    symbol,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    sum(price * volume) / sum(volume) AS vwap,
    min(price) AS min_price,
    max(price) AS max_price
FROM copies
GROUP BY ALL
