WITH messages AS (FROM bronze_ticks)
SELECT
    event_id,
    count(*) AS rejected_copies,
    concat_ws(
        ',',
        CASE WHEN bool_or(symbol IS NULL) THEN 'missing_symbol' END,
        CASE WHEN bool_or(event_time IS NULL) THEN 'bad_event_time' END,
        CASE WHEN bool_or(coalesce(price, 0) <= 0) THEN 'bad_price' END,
        CASE WHEN bool_or(coalesce(volume, 0) <= 0) THEN 'bad_volume' END
    ) AS faults,
    max(ingestion_time) AS last_ingestion_time
FROM $typed_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING NOT bool_or($is_valid)
