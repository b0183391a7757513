SELECT
    date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    symbol,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price,
    sum(price * volume) / sum(volume) AS vwap,
    avg(ask - bid) AS avg_spread,
    max($delay) AS max_event_delay_seconds
FROM ticks
GROUP BY ALL
