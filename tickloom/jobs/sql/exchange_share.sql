SELECT
    event_time::DATE AS trade_date,
    symbol,
    exchange,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    sum(price * volume) AS notional_value,
    sum(price * volume) / sum(volume) AS vwap,
    sum(volume) / sum(sum(volume)) OVER (PARTITION BY trade_date, symbol) AS volume_share
FROM silver_ticks
GROUP BY 1, 2, 3
