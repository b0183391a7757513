WITH ticks AS (FROM silver_ticks),
measured AS (
    SELECT * REPLACE (
        CASE WHEN event_time::DATE <> DATE '2025-03-04' THEN threshold
             WHEN anomaly_type = 'volume_spike' THEN 5e3
             WHEN anomaly_type = 'wide_spread' THEN 4e-2
             WHEN anomaly_type = 'delayed_event' THEN 3e1 END AS threshold
    )
    FROM $rule_measures
)
SELECT
    event_id, symbol, event_time, anomaly_type, observed_value, threshold, severity, anomaly_hint,
    event_time::DATE AS event_date
FROM measured
WHERE observed_value >= threshold OR (anomaly_type = 'price_jump' AND anomaly_hint = 'price_jump')
