SELECT
    topic,
    kafka_partition,
    count(*) AS bronze_rows,
    count(DISTINCT kafka_offset) AS distinct_offsets,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    count(*) FILTER (kafka_timestamp < TIMESTAMPTZ '2025-03-04 18:00:00+00') AS first_run_rows
FROM kafka_ticks
GROUP BY ALL
