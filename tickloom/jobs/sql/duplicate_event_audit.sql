SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT (symbol, event_time, price, volume, bid, ask)) AS versions,
    min(ingestion_time) AS first_ingestion_time,
    max(ingestion_time) AS last_ingestion_time,
    count(*) FILTER (anomaly_hint = 'duplicate_event') AS marked_copies,
    count(DISTINCT anomaly_hint IS NOT DISTINCT FROM 'price_jump') = 2 AS jump_at_risk
FROM parsed_ticks
WHERE $is_valid
GROUP BY event_id
HAVING count(*) > 1
