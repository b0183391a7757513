SELECT
    event_id, symbol, event_time, price,
    count(*) OVER so_far AS running_trades,
    (sum(volume) OVER so_far)::BIGINT AS running_volume,
    sum(price * volume) OVER so_far / sum(volume) OVER so_far AS running_vwap
FROM silver_ticks
WINDOW so_far AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time)
