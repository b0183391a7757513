WITH checks AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2025-03-03 00:15:00+00', $close, INTERVAL 15 MINUTE)) AS check_time
)
SELECT
    check_time,
    symbol,
    count(*) AS total_events,
    max(event_time) AS latest_event_time,
    last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS last_price,
    CASE WHEN max(event_time) < check_time - INTERVAL 5 MINUTE THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM checks
JOIN silver_ticks ON ingestion_time <= check_time
GROUP BY check_time, symbol
