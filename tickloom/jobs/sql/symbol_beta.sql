WITH returns AS $bar_returns,
paired AS (
    SELECT own.symbol, own.bar, own.log_return, avg(other.log_return) AS market
    FROM returns own
    JOIN returns other ON own.bar = other.bar AND own.symbol <> other.symbol
    GROUP BY ALL
)
SELECT
    symbol,
    count(*) AS observations,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(log_return, market) END AS beta,
    CASE WHEN count(DISTINCT market) > 1 THEN regr_intercept(log_return, market) END AS alpha,
    CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1
         THEN corr(log_return, market) ** 2 END AS r_squared
FROM paired
GROUP BY symbol
HAVING count(*) >= 5
