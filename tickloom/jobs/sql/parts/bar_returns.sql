WITH bars AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS bar, quantile_disc(price, 0.5) AS price
    FROM silver_ticks
    WHERE anomaly_hint IS DISTINCT FROM 'price_jump'
    GROUP BY ALL
)
SELECT later.symbol, later.bar, ln(later.price / earlier.price) AS log_return
FROM bars later
JOIN bars earlier ON later.symbol = earlier.symbol AND later.bar = earlier.bar + INTERVAL 5 MINUTE
