WITH messages AS (FROM bronze_ticks)
SELECT
    *, ask - bid AS spread, (ask + bid) / 2 AS mid_price, price * volume AS notional_value,
    $delay AS event_delay_seconds
FROM $clean_ticks
