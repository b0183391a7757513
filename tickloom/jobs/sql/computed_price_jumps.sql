WITH recent AS (
    SELECT *, list(price) OVER (
        PARTITION BY symbol ORDER BY event_time, sequence_number NULLS FIRST, event_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS before
    FROM silver_ticks
)
SELECT
    event_id, symbol, event_time, price,
    list_sort(before)[3] AS reference_price,
    price / reference_price - 1 AS price_change,
    anomaly_hint IS NOT DISTINCT FROM 'price_jump' AS hinted
FROM recent
WHERE len(before) = 5 AND abs(price_change) >= 5e-2
