SELECT
    event_id, symbol, event_time, volume,
    quantile_disc(volume, 0.5) OVER (PARTITION BY symbol, event_time::DATE) AS median_volume,
    volume / median_volume AS volume_ratio,
    volume >= 10000 AS over_fixed_threshold
FROM silver_ticks
QUALIFY volume >= 8::HUGEINT * median_volume
