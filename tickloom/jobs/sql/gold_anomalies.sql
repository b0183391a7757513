WITH ticks AS (FROM silver_ticks)
SELECT * FROM $anomalies
