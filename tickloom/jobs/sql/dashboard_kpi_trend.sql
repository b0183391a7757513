WITH ticks AS (FROM silver_ticks)
SELECT * FROM $minute_kpis ORDER BY window_start DESC, symbol
