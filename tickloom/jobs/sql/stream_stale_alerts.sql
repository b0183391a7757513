SELECT
    symbol,
    event_time AS last_event_time,
    event_time + INTERVAL 5 MINUTE AS stale_from,
    lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS resumed_time
FROM (SELECT DISTINCT symbol, event_time FROM silver_ticks)
QUALIFY stale_from < coalesce(resumed_time, $close)
