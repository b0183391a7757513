WITH messages AS (FROM bronze_ticks),
faulty AS MATERIALIZED (FROM $typed_messages WHERE is_object AND NOT $is_valid),
sent AS (
    SELECT
        *,
        TRY_CAST(raw_json ->> 'event_time' AS DOUBLE) AS sent_time,
        TRY_CAST(raw_json ->> 'volume' AS DOUBLE) AS sent_volume,
        epoch_us(ingestion_time - INTERVAL 7 DAY) AS earliest,
        epoch_us(ingestion_time + INTERVAL 7 DAY) AS latest
    FROM faulty
),
mended AS (
    SELECT
        event_id,
        coalesce(sent.symbol, message_key) AS symbol,
        coalesce(sent.event_time, make_timestamptz(round(
            CASE WHEN sent_time * 1e6 BETWEEN earliest AND latest THEN sent_time * 1e6
                 WHEN sent_time * 1e3 BETWEEN earliest AND latest THEN sent_time * 1e3
                 WHEN sent_time BETWEEN earliest AND latest THEN sent_time END
        )::BIGINT)) AS event_time,
        price,
        coalesce(
            sent.volume,
            CASE WHEN sent_volume = floor(sent_volume) AND abs(sent_volume) < 2 ** 53 THEN sent_volume::BIGINT END
        ) AS volume,
        bid, ask, exchange, sequence_number, producer_time, anomaly_hint,
        ingestion_time, source_type, topic, kafka_partition, kafka_offset,
        concat_ws(
            ',',
            CASE WHEN sent.symbol IS NULL THEN 'symbol' END,
            CASE WHEN sent.event_time IS NULL THEN 'event_time' END,
            CASE WHEN sent.volume IS NULL THEN 'volume' END
        ) AS repaired_fields
    FROM sent
)
FROM mended WHERE $is_valid
