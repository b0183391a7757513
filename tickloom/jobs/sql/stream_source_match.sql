WITH messages AS (
    SELECT raw_json, source_type, source_timestamp AS seen FROM $broker_messages
    UNION ALL
    SELECT raw_json, source_type, modified_time FROM $file_messages
)
SELECT
    event_id,
    min(seen) FILTER (source_type = 'kafka') AS first_kafka_time,
    min(seen) FILTER (source_type = 'files') AS first_file_time,
    epoch_us(first_file_time) - epoch_us(first_kafka_time) AS file_lag_microseconds
FROM $typed_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(DISTINCT source_type) = 2
