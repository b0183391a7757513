WITH quotes AS (
    SELECT *, (ask + bid) / 2 AS mid, sign(price - mid) AS side FROM silver_ticks
    WHERE 0 < bid AND bid <= ask AND anomaly_hint IS DISTINCT FROM 'price_jump'
),
instants AS (
    SELECT symbol, event_time, last(mid ORDER BY sequence_number NULLS FIRST, event_id) AS later_mid
    FROM quotes GROUP BY ALL
)
SELECT
    quotes.event_time::DATE AS trade_date,
    quotes.symbol,
    exchange,
    count(*) AS trade_count,
    sum(volume)::BIGINT AS total_volume,
    sum(2 * side * (price - mid) / mid * volume) / sum(volume) AS effective_spread,
    sum(2 * side * (later_mid - mid) / mid * volume) / sum(volume) AS price_impact,
    sum(2 * side * (price - later_mid) / mid * volume) / sum(volume) AS realized_spread
FROM quotes
ASOF JOIN instants ON quotes.symbol = instants.symbol AND quotes.event_time + INTERVAL 300 SECOND >= instants.event_time
WHERE abs(price - mid) > price * 1e-12
GROUP BY ALL
