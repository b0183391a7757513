WITH traded AS (SELECT symbol, count(*) AS ticks, max(event_time) AS latest FROM silver_ticks GROUP BY symbol),
known AS (
    SELECT *, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM traded FULL JOIN listed_symbols USING (symbol)
)
SELECT
    symbol,
    CASE WHEN asset_class IS NULL THEN 'unlisted' WHEN ticks IS NULL THEN 'silent' ELSE 'active' END AS status,
    asset_class,
    coalesce(ticks, 0) AS tick_count,
    latest AS latest_event_time,
    CASE WHEN asset_class IS NULL
         THEN min(symbol) FILTER (asset_class IS NOT NULL) OVER (PARTITION BY plain) END AS likely_symbol
FROM known
