SELECT symbol AS message_key, * EXCLUDE (ingestion_time, source_type, topic, kafka_partition, kafka_offset)
FROM silver_ticks
