WITH messages AS (
    SELECT * REPLACE (
        CASE WHEN modified_time < $close - INTERVAL 24 HOUR THEN $close - INTERVAL 24 HOUR ELSE $close END
        AS ingestion_time
    )
    FROM $file_messages
),
ticks AS $clean_ticks
SELECT * FROM $minute_kpis
