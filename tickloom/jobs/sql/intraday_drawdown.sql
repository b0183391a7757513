WITH highs AS (
    SELECT *, max(price) OVER so_far AS peak
    FROM silver_ticks
    WHERE anomaly_hint IS DISTINCT FROM 'price_jump'
    WINDOW so_far AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time, sequence_number NULLS FIRST, event_id)
)
SELECT
    symbol,
    event_time::DATE AS trade_date,
    1 - price / peak AS max_drawdown,
    peak AS peak_price,
    price AS trough_price,
    event_time AS trough_time
FROM highs
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY price / peak, event_time, peak, price) = 1
