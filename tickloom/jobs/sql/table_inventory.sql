WITH messages AS (FROM bronze_ticks), ticks AS $clean_ticks
SELECT 'bronze_ticks_raw' AS table_name, true AS is_present, count(*) AS row_count FROM messages
UNION ALL SELECT 'silver_ticks_clean', true, count(*) FROM ticks
UNION ALL SELECT 'gold_symbol_kpis', true, count(*) FROM $minute_kpis
UNION ALL SELECT 'gold_anomalies', true, count(*) FROM $anomalies
UNION ALL SELECT 'gold_market_health', true, count(DISTINCT symbol) FROM ticks
