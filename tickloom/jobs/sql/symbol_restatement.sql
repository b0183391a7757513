WITH spellings AS (
    SELECT symbol, is_listed, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (
        SELECT symbol, true AS is_listed FROM listed_symbols
        UNION SELECT symbol, false FROM silver_ticks ANTI JOIN listed_symbols USING (symbol)
    )
),
fixes AS (
    SELECT wrong.symbol, min(listed.symbol) AS fixed
    FROM spellings wrong JOIN spellings listed USING (plain)
    WHERE listed.is_listed AND NOT wrong.is_listed
    GROUP BY 1
),
ticks AS (SELECT * REPLACE (coalesce(fixed, symbol) AS symbol) FROM (FROM silver_ticks LEFT JOIN fixes USING (symbol))),
corrected AS (SELECT date_trunc('minute', event_time) AS window_start, symbol, count(fixed) AS n FROM ticks GROUP BY ALL),
flagged AS (SELECT date_trunc('minute', event_time) AS window_start, symbol, count(*) AS n FROM $anomalies GROUP BY ALL),
minutes AS $minute_kpis
SELECT minutes.*, corrected.n AS corrected_ticks, coalesce(flagged.n, 0) AS anomaly_count
FROM minutes JOIN corrected USING (window_start, symbol) LEFT JOIN flagged USING (window_start, symbol)
