SELECT symbol, count(*) AS events, min(price) AS min_price, max(price) AS max_price, sum(volume)::BIGINT AS total_volume
FROM silver_ticks
GROUP BY symbol
ORDER BY events DESC, symbol
