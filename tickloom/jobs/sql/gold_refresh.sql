WITH ticks AS (FROM silver_ticks)
SELECT
    'gold_symbol_kpis' AS table_name,
    count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count,
    coalesce(sum(trade_count), 0)::BIGINT AS tick_count
FROM $minute_kpis
UNION ALL
SELECT 'gold_anomalies', count(*), count(DISTINCT symbol), count(DISTINCT event_id) FROM $anomalies
UNION ALL
SELECT 'gold_market_health', count(*), count(DISTINCT symbol), coalesce(sum(total_events), 0)::BIGINT FROM $health
