WITH messages AS (FROM bronze_ticks), ticks AS $clean_ticks
SELECT
    0::BIGINT AS missing_tables,
    (SELECT count(*) FROM bronze_ticks) AS bronze_rows,
    (SELECT max(ingestion_time) FROM bronze_ticks) AS latest_ingestion_time,
    count(*) AS silver_rows,
    count(DISTINCT event_id) AS distinct_event_ids,
    min(event_time) AS earliest_event_time,
    max(event_time) AS latest_event_time,
    max($delay) AS max_event_delay_seconds,
    (SELECT count(*) FROM $minute_kpis) AS kpi_rows,
    (SELECT count(*) FROM $anomalies) AS anomaly_rows,
    count(DISTINCT symbol) AS market_health_rows
FROM ticks
