WITH RECURSIVE ticks AS (FROM silver_ticks),
bars AS MATERIALIZED (
    SELECT symbol, window_start, vwap, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step
    FROM $minute_kpis
),
smoothed AS (
    SELECT *, vwap AS fast_average, vwap AS slow_average FROM bars WHERE step = 1
    UNION ALL
    SELECT bars.*, (2 * bars.vwap + 11 * fast_average) / 13, (2 * bars.vwap + 25 * slow_average) / 27
    FROM smoothed
    JOIN bars ON bars.symbol = smoothed.symbol AND bars.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
