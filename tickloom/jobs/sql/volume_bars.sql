WITH placed AS (
    SELECT
        *, row_number() OVER so_far AS place, sum(volume) OVER so_far AS last_unit,
        sum(volume) OVER (PARTITION BY symbol, event_time::DATE) AS day_volume
    FROM silver_ticks
    WINDOW so_far AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time, sequence_number NULLS FIRST, event_id)
),
pieces AS (
    SELECT *, least(last_unit, day_volume * (bar + 1) // 50) - greatest(last_unit - volume, day_volume * bar // 50) AS units
    FROM (SELECT *, unnest(range(50)) AS bar FROM placed)
)
SELECT
    symbol,
    event_time::DATE AS trade_date,
    bar::INTEGER AS bar_number,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    arg_min(price, place) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    arg_max(price, place) AS close_price,
    count(*) AS trade_count,
    sum(units)::BIGINT AS total_volume,
    sum(price * units) AS notional_value
FROM pieces
WHERE units > 0
GROUP BY ALL
