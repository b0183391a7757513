WITH loads AS (SELECT ingestion_time, max(least(event_time, ingestion_time)) AS reached FROM silver_ticks GROUP BY ALL),
fronts AS (
    SELECT
        ingestion_time,
        max(reached) OVER (ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM loads
),
ticks AS (
    FROM silver_ticks JOIN fronts USING (ingestion_time)
    WHERE front IS NULL OR date_trunc('minute', event_time) + INTERVAL 3 MINUTE > front
)
FROM $minute_kpis
WHERE window_end + INTERVAL 2 MINUTE <= (SELECT max(reached) FROM loads)
