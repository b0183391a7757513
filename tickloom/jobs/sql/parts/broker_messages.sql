SELECT
    topic, kafka_partition, kafka_offset, kafka_timestamp AS source_timestamp,
    decode(kafka_key) AS message_key, decode(kafka_value) AS raw_json,
    kafka_timestamp AS ingestion_time, 'kafka' AS source_type
FROM kafka_ticks
