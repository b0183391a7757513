WITH yesterday AS (
    WITH ticks AS (FROM silver_ticks WHERE ingestion_time < $close - INTERVAL 24 HOUR)
    SELECT * REPLACE (
        CASE WHEN latest_event_time < $close - INTERVAL 1445 MINUTE THEN 'STALE' ELSE 'FRESH' END AS freshness_status
    )
    FROM $health
),
today AS (WITH ticks AS (FROM silver_ticks) SELECT * FROM $health)
SELECT
    moment, symbol, last_price, total_events, total_anomalies, freshness_status,
    total_events AS kpi_trades, total_anomalies AS anomaly_rows
FROM (SELECT unnest(['before', 'failed']) AS moment, * FROM yesterday UNION ALL SELECT 'after', * FROM today)
