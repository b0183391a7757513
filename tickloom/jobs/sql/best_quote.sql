WITH standing AS (
    SELECT trade.event_id, quoted.bid, quoted.ask
    FROM silver_ticks trade
    JOIN silver_ticks quoted
        ON quoted.symbol = trade.symbol
        AND quoted.event_time BETWEEN trade.event_time - INTERVAL 60 SECOND AND trade.event_time
    WHERE quoted.exchange IS NOT NULL AND 0 < quoted.bid AND quoted.bid <= quoted.ask
    QUALIFY row_number() OVER (
        PARTITION BY trade.event_id, quoted.exchange
        ORDER BY quoted.event_time DESC, quoted.sequence_number DESC NULLS LAST, quoted.event_id DESC
    ) = 1
)
SELECT
    event_id, symbol, event_time, price,
    count(standing.bid) AS exchange_count,
    max(standing.bid) AS best_bid,
    min(standing.ask) AS best_ask,
    price < best_bid OR price > best_ask AS outside_quote
FROM silver_ticks
LEFT JOIN standing USING (event_id)
GROUP BY event_id, symbol, event_time, price
