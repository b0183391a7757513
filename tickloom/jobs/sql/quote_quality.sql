SELECT
    symbol,
    exchange,
    count(*) AS tick_count,
    count(*) FILTER (ask - bid IS NULL) AS missing_quotes,
    count(ask - bid) FILTER (least(bid, ask) <= 0) AS nonpositive_quotes,
    count(*) FILTER (0 < ask AND ask < bid) AS crossed_quotes,
    count(*) FILTER (0 < bid AND bid = ask) AS locked_quotes,
    count(*) FILTER (0 < bid AND bid < ask AND price NOT BETWEEN bid AND ask) AS outside_quotes,
    count(*) FILTER (0 < bid AND bid < ask AND price BETWEEN bid AND ask) AS sound_quotes,
    avg((ask - bid) / price) FILTER (0 < bid AND bid < ask) AS avg_relative_spread
FROM silver_ticks
GROUP BY ALL
