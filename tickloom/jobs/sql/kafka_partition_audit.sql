WITH steps AS (
    SELECT *, kafka_offset - 1 - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS gap
    FROM kafka_ticks
)
SELECT
    topic,
    kafka_partition,
    count(*) AS records,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER (kafka_value IS NULL) AS null_values,
    coalesce(sum(octet_length(kafka_value)), 0)::BIGINT AS value_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM steps
GROUP BY topic, kafka_partition
