WITH ticks AS (FROM silver_ticks),
marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 60 SECOND AS opens
    FROM $anomalies
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_time) AS episode FROM marked)
SELECT
    symbol,
    min(event_time) AS episode_start,
    max(event_time) AS episode_end,
    count(*) AS anomaly_count,
    count(DISTINCT event_id) AS tick_count,
    string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS anomaly_types,
    CASE WHEN bool_or(severity = 'high') THEN 'high' ELSE 'medium' END AS severity
FROM numbered
GROUP BY symbol, episode
