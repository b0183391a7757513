WITH ticks AS (FROM silver_ticks),
verdicts AS (
    SELECT
        symbol,
        anomaly_type,
        coalesce(observed_value >= threshold, false) AS flagged,
        anomaly_hint IS NOT DISTINCT FROM anomaly_type AS hinted
    FROM $rule_measures
    WHERE threshold IS NOT NULL
)
SELECT
    symbol,
    anomaly_type,
    count(*) FILTER (flagged AND hinted) AS both_count,
    count(*) FILTER (flagged AND NOT hinted) AS rule_only,
    count(*) FILTER (hinted AND NOT flagged) AS hint_only,
    count(*) FILTER (NOT flagged AND NOT hinted) AS neither_count,
    avg(flagged::INTEGER) FILTER (hinted) AS hint_recall,
    avg(hinted::INTEGER) FILTER (flagged) AS hint_precision
FROM verdicts
GROUP BY ALL
