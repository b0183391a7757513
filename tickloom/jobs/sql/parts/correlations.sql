WITH returns AS $bar_returns
SELECT
    a.symbol AS symbol_a,
    b.symbol AS symbol_b,
    count(*) AS shared_returns,
    CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
         THEN corr(a.log_return, b.log_return) END AS correlation
FROM returns a
JOIN returns b ON a.bar = b.bar AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
