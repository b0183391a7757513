WITH sided AS (
    SELECT
        *,
        CASE WHEN 0 < bid AND bid <= ask AND abs(price - (ask + bid) / 2) > 2e-1 * (ask - bid)
             THEN sign(price - (ask + bid) / 2)
             ELSE coalesce(sign(price - lag(price) OVER in_order), 0) END AS side
    FROM silver_ticks
    WINDOW in_order AS (PARTITION BY symbol ORDER BY event_time, sequence_number NULLS FIRST, event_id)
)
SELECT
    symbol,
    date_trunc('minute', event_time) AS window_start,
    sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
    sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
    sum(if(side = 0, volume, 0))::BIGINT AS unsigned_volume,
    (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided
GROUP BY symbol, window_start
