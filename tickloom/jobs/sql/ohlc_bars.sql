SELECT
    symbol,
    date_trunc('minute', event_time) AS window_start,
    first(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS close_price,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    sum(price * volume) AS notional_value
FROM silver_ticks
GROUP BY ALL
