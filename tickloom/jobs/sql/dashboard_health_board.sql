WITH ticks AS (FROM silver_ticks)
SELECT
    symbol, latest_event_time, last_price, total_events, total_volume, total_anomalies, max_event_delay_seconds,
    freshness_status
FROM $health
ORDER BY symbol
