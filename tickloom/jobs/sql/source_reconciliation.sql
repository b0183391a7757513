WITH messages AS (
    SELECT raw_json, source_type FROM $broker_messages UNION ALL SELECT raw_json, source_type FROM $file_messages
),
events AS (
    SELECT
        event_id,
        count(*) FILTER (source_type = 'kafka') AS kafka_copies,
        count(*) FILTER (source_type = 'files') AS file_copies,
        list_sort(list(DISTINCT (symbol, event_time, price, volume)) FILTER (source_type = 'kafka')) AS in_kafka,
        list_sort(list(DISTINCT (symbol, event_time, price, volume)) FILTER (source_type = 'files')) AS in_files
    FROM $typed_messages
    WHERE $is_valid
    GROUP BY event_id
)
SELECT
    event_id, kafka_copies, file_copies,
    CASE WHEN file_copies = 0 THEN 'kafka_only' WHEN kafka_copies = 0 THEN 'files_only'
         WHEN in_kafka = in_files THEN 'same' ELSE 'differs' END AS status
FROM events
