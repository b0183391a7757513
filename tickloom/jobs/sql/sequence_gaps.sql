WITH numbers AS (
    SELECT symbol, sequence_number, min(event_time) AS earliest, max(event_time) AS latest
    FROM silver_ticks
    WHERE sequence_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    symbol,
    lag(sequence_number) OVER ascending + 1 AS gap_start,
    sequence_number - 1 AS gap_end,
    sequence_number - 1 - lag(sequence_number) OVER ascending AS missing_count,
    lag(latest) OVER ascending AS time_before,
    earliest AS time_after
FROM numbers
WINDOW ascending AS (PARTITION BY symbol ORDER BY sequence_number)
QUALIFY missing_count > 0
