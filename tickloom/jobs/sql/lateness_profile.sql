WITH fronts AS (
    SELECT *, max(event_time) OVER (ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS front
    FROM silver_ticks
),
allowances AS (SELECT unnest([0, 30, 60, 120, 300, 3600]) AS allowed_seconds)
SELECT
    allowed_seconds,
    (SELECT count(*) FROM silver_ticks) AS total_ticks,
    count(event_id) AS late_ticks,
    coalesce(sum(volume), 0)::BIGINT AS late_volume,
    count(DISTINCT (symbol, date_trunc('minute', event_time))) FILTER (event_id IS NOT NULL) AS affected_windows
FROM allowances
LEFT JOIN fronts ON date_trunc('minute', event_time) + to_seconds(60 + allowed_seconds) <= front
GROUP BY allowed_seconds
