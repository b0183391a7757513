WITH ticks AS (FROM silver_ticks)
SELECT event_time, symbol, anomaly_type, observed_value, threshold, severity, anomaly_hint
FROM $anomalies
ORDER BY event_time DESC
