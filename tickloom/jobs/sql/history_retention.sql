WITH ticks AS (FROM silver_ticks WHERE event_time >= TIMESTAMPTZ '2025-03-04 18:00:00+00'),
expired AS (SELECT symbol, count(*) AS n, sum(volume) AS units FROM silver_ticks ANTI JOIN ticks USING (event_id) GROUP BY 1),
earliest AS (SELECT symbol, min(event_time) AS earliest_live_time FROM ticks GROUP BY 1),
live AS $tallies
SELECT
    symbol,
    coalesce(n, 0) AS archived_ticks,
    coalesce(units, 0)::BIGINT AS archived_volume,
    coalesce(trades, 0) AS live_ticks,
    coalesce(minutes, 0) AS kpi_rows,
    coalesce(findings, 0) AS anomaly_rows,
    live_ticks AS health_events,
    anomaly_rows AS health_anomalies,
    earliest_live_time
FROM live JOIN earliest USING (symbol) FULL JOIN expired USING (symbol)
