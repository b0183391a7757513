WITH messages AS (
    SELECT * REPLACE (
        CASE WHEN modified_time < $close - INTERVAL 24 HOUR THEN $close - INTERVAL 24 HOUR ELSE $close END
        AS ingestion_time
    )
    FROM $file_messages
    UNION ALL BY NAME
    SELECT * FROM $broker_messages
),
ticks AS $clean_ticks,
copies AS (
    SELECT
        event_id,
        count(*) FILTER (source_type = 'kafka') AS kafka_copies,
        count(*) FILTER (source_type = 'files') AS file_copies
    FROM $loaded_ticks
    WHERE $is_valid
    GROUP BY event_id
),
flagged AS (SELECT event_id, count(*) AS n FROM $anomalies GROUP BY event_id)
SELECT
    event_id, symbol, event_time, price, volume, ingestion_time, source_type, kafka_copies, file_copies,
    coalesce(n, 0) AS anomaly_count
FROM ticks JOIN copies USING (event_id) LEFT JOIN flagged USING (event_id)
