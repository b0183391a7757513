-- Per symbol, what the gold tables of `ticks` hold.
WITH found AS $anomalies
SELECT
    symbol, count(*) AS trades, count(DISTINCT date_trunc('minute', event_time)) AS minutes,
    (SELECT count(*) FROM found WHERE found.symbol = ticks.symbol) AS findings
FROM ticks
GROUP BY symbol
