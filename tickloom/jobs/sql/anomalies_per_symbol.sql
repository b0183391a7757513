WITH ticks AS (FROM silver_ticks)
SELECT
    symbol,
    count(*) AS total_anomalies,
    count(*) FILTER (severity = 'high') AS high_anomalies,
    max(event_time) AS latest_anomaly_time
FROM $anomalies
GROUP BY symbol
