SELECT
    spike.event_id, spike.symbol, spike.event_time, spike.price, spike.volume,
    count(*) FILTER (near.event_time < spike.event_time) AS trades_before,
    count(*) FILTER (near.event_time > spike.event_time) AS trades_after,
    coalesce(sum(near.volume) FILTER (near.event_time < spike.event_time), 0)::BIGINT AS volume_before,
    coalesce(sum(near.volume) FILTER (near.event_time > spike.event_time), 0)::BIGINT AS volume_after,
    sum(near.price * near.volume) FILTER (near.event_time < spike.event_time) / volume_before AS vwap_before,
    sum(near.price * near.volume) FILTER (near.event_time > spike.event_time) / volume_after AS vwap_after
FROM silver_ticks spike
JOIN silver_ticks near
    ON near.symbol = spike.symbol AND abs(epoch_us(near.event_time) - epoch_us(spike.event_time)) <= 60000000
WHERE spike.volume >= 10000
GROUP BY 1, 2, 3, 4, 5
