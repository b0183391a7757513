WITH early AS (
    WITH messages AS (FROM bronze_ticks WHERE ingestion_time < TIMESTAMPTZ '2025-03-05 00:00:00+00'), ticks AS $clean_ticks
    SELECT * FROM $tallies
),
revised AS (
    WITH messages AS (FROM bronze_ticks), ticks AS $clean_ticks
    SELECT
        symbol, count(*) AS all_trades, count(DISTINCT date_trunc('minute', event_time)) AS all_minutes,
        count(*) FILTER (volume >= 5000) + count(*) FILTER ((ask - bid) / price >= 4e-2)
            + count(*) FILTER ($delay >= 30) + count(*) FILTER (anomaly_hint = 'price_jump') AS all_findings
    FROM ticks
    GROUP BY symbol
),
stages(stage, symbol, silver_rows, kpi_rows, anomaly_rows, kpi_trades) AS (
    SELECT 'first_run', symbol, trades, minutes, findings, trades FROM early
    UNION ALL
    SELECT 'silver_only', symbol, coalesce(all_trades, 0), coalesce(minutes, 0), coalesce(findings, 0), coalesce(trades, 0)
    FROM early FULL JOIN revised USING (symbol)
    UNION ALL
    SELECT 'gold_only', symbol, all_trades, all_minutes, all_findings, all_trades FROM revised
)
SELECT *, kpi_trades AS health_events, anomaly_rows AS health_anomalies FROM stages
