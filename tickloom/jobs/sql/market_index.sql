WITH members AS (FROM listed_symbols WHERE base_price > 0),
closes AS (
    SELECT
        asset_class, symbol, date_trunc('minute', event_time) AS window_start,
        last(price ORDER BY event_time, sequence_number NULLS FIRST, event_id) AS price
    FROM silver_ticks JOIN members USING (symbol)
    WHERE anomaly_hint IS DISTINCT FROM 'price_jump'
    GROUP BY ALL
),
grid AS (FROM (SELECT DISTINCT asset_class, window_start FROM closes) JOIN members USING (asset_class))
SELECT
    grid.asset_class,
    grid.window_start,
    count(*) AS member_count,
    count(*) FILTER (closes.window_start = grid.window_start) AS traded_members,
    100 * avg(price / base_price) AS index_level,
    count(*) FILTER (price > base_price) AS above_base,
    count(*) FILTER (price < base_price) AS below_base
FROM grid ASOF JOIN closes ON grid.symbol = closes.symbol AND grid.window_start >= closes.window_start
GROUP BY ALL
