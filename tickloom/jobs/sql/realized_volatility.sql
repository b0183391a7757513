WITH closes AS (
    SELECT
        symbol,
        date_trunc('minute', event_time) AS bar,
        last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS price
    FROM silver_ticks
    WHERE anomaly_hint IS DISTINCT FROM 'price_jump'
    GROUP BY 1, 2
),
returns AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, bar::DATE ORDER BY bar)) AS log_return FROM closes
)
SELECT
    symbol,
    bar::DATE AS trade_date,
    count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS realized_volatility,
    max(abs(log_return)) AS max_abs_return
FROM returns
GROUP BY ALL
