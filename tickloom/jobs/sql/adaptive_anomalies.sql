WITH measured AS (
    SELECT *, 'volume_spike' AS anomaly_type, volume::DOUBLE AS observed_value FROM silver_ticks
    UNION ALL SELECT *, 'wide_spread', (ask - bid) / price FROM silver_ticks
),
days AS (
    SELECT
        symbol, anomaly_type, event_time::DATE AS trade_date,
        quantile_disc(observed_value, 0.99) AS threshold, count(*) AS previous_day_ticks
    FROM measured
    GROUP BY ALL
)
SELECT event_id, measured.symbol, event_time, measured.anomaly_type, observed_value, threshold, previous_day_ticks
FROM measured
ASOF JOIN days
    ON measured.symbol = days.symbol AND measured.anomaly_type = days.anomaly_type AND event_time::DATE > trade_date
WHERE observed_value > threshold
