-- One row of `loaded` per event.
SELECT * FROM loaded
WHERE $is_valid
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY producer_time, ingestion_time, kafka_offset, symbol, event_time, price, volume, bid, ask, exchange,
        sequence_number, anomaly_hint, source_type, topic, kafka_partition
) = 1
