WITH messages AS (FROM bronze_ticks),
ranked AS (
    SELECT
        ingestion_time,
        $is_valid AS passed,
        row_number() OVER (PARTITION BY event_id, $is_valid ORDER BY producer_time, ingestion_time) AS copy_number
    FROM $typed_messages
)
SELECT
    date_trunc('hour', ingestion_time) AS ingestion_hour,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT passed) AS rejected_rows,
    count(*) FILTER (passed AND copy_number > 1) AS duplicate_rows,
    count(*) FILTER (passed AND copy_number = 1) AS kept_rows
FROM ranked
GROUP BY ALL
