WITH ticks AS (FROM silver_ticks)
SELECT anomaly_type, severity, count(*) AS anomaly_count
FROM $anomalies
GROUP BY ALL
ORDER BY anomaly_count DESC, anomaly_type
