WITH ticks AS (FROM silver_ticks),
candidates AS (
    SELECT 'volume_spike' AS anomaly_type, unnest([2500, 5000, 10000, 20000, 50000])::DOUBLE AS candidate
    UNION ALL SELECT 'wide_spread', unnest([5e-3, 1e-2, 2e-2, 4e-2, 8e-2])
    UNION ALL SELECT 'delayed_event', unnest([15, 30, 60, 120, 300])
)
SELECT
    anomaly_type,
    candidate AS threshold,
    count(*) FILTER (observed_value >= candidate) AS flagged_ticks,
    count(DISTINCT symbol) FILTER (observed_value >= candidate) AS flagged_symbols,
    flagged_ticks / nullif(count(event_id), 0) AS flagged_share
FROM candidates
LEFT JOIN $rule_measures USING (anomaly_type)
GROUP BY anomaly_type, candidate
