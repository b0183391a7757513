SELECT * EXCLUDE (ingestion_time, source_type, topic, kafka_partition, kafka_offset) FROM parsed_ticks
