SELECT * EXCLUDE (ingestion_time) FROM $broker_messages
