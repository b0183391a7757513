WITH bars AS (
    SELECT
        symbol,
        time_bucket(INTERVAL 5 MINUTE, event_time) AS bar,
        last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS last_price,
        max(event_time) AS last_event_time,
        count(*) AS trades,
        sum(volume)::BIGINT AS volume
    FROM silver_ticks
    GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(bar), max(bar), INTERVAL 5 MINUTE)) AS window_start
    FROM bars
    GROUP BY symbol, bar::DATE
)
SELECT
    grid.symbol, window_start, last_price, last_event_time,
    CASE WHEN bar = window_start THEN trades ELSE 0 END AS trade_count,
    CASE WHEN bar = window_start THEN volume ELSE 0 END AS total_volume,
    bar <> window_start AS filled
FROM grid
ASOF JOIN bars ON grid.symbol = bars.symbol AND window_start >= bar
