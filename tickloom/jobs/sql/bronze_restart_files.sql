WITH messages AS $file_messages
SELECT
    CASE WHEN modified_time < TIMESTAMPTZ '2025-03-04 00:00:00+00' THEN TIMESTAMPTZ '2025-03-04 00:00:00+00'
         WHEN modified_time < TIMESTAMPTZ '2025-03-05 00:00:00+00' THEN TIMESTAMPTZ '2025-03-05 00:00:00+00'
         ELSE TIMESTAMPTZ '2025-03-06 00:00:00+00' END AS ingestion_time,
    symbol AS message_key,
    count(*) AS bronze_rows
FROM $typed_messages
GROUP BY 1, 2
