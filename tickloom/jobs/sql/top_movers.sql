WITH hours AS (
    SELECT
        date_trunc('hour', event_time) AS hour_start,
        symbol,
        first(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS open_price,
        last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS close_price,
        close_price / open_price - 1 AS price_change
    FROM silver_ticks
    WHERE anomaly_hint IS DISTINCT FROM 'price_jump'
    GROUP BY 1, 2
)
SELECT
    hour_start,
    CASE WHEN price_change > 0 THEN 'up' ELSE 'down' END AS direction,
    (row_number() OVER (PARTITION BY hour_start, direction ORDER BY abs(price_change) DESC, symbol))::INTEGER AS place,
    symbol, open_price, close_price, price_change
FROM hours
WHERE price_change <> 0
QUALIFY place <= 5
