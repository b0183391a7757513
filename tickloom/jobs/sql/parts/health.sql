WITH found AS $anomalies
SELECT
    symbol,
    max(event_time) AS latest_event_time,
    last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS last_price,
    count(*) AS total_events,
    sum(volume)::BIGINT AS total_volume,
    max($delay) AS max_event_delay_seconds,
    (SELECT count(*) FROM found WHERE found.symbol = ticks.symbol) AS total_anomalies,
    $close AS health_checked_time,
    CASE WHEN max(event_time) < $close - INTERVAL 5 MINUTE THEN 'STALE' ELSE 'FRESH' END AS freshness_status
FROM ticks
GROUP BY symbol
