WITH RECURSIVE strong AS (FROM $correlations WHERE shared_returns >= 15 AND correlation >= 0.7),
links AS MATERIALIZED (
    SELECT symbol_a AS symbol, symbol_b AS other FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong
),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM silver_ticks
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.member
)
SELECT
    symbol,
    min(member) AS group_symbol,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach
GROUP BY symbol
