WITH messages AS (FROM bronze_ticks)
SELECT
    topic, kafka_partition, kafka_offset, source_timestamp, message_key, raw_json, ingestion_time, source_type,
    CASE WHEN NOT is_object THEN 'not_json_object'
         WHEN event_id IS NULL THEN 'missing_event_id'
         WHEN symbol IS NULL THEN 'missing_symbol'
         WHEN event_time IS NULL THEN 'bad_event_time'
         WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
         ELSE 'bad_volume' END AS reject_reason
FROM $typed_messages
WHERE NOT $is_valid
