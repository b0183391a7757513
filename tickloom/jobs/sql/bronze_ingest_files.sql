WITH messages AS $file_messages
SELECT topic, kafka_partition, kafka_offset, symbol AS message_key, raw_json, source_type, event_id
FROM $typed_messages
