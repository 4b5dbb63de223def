-- Gap-filled daily order price per priority, its 20-row average, log return and 20-row return volatility.
WITH daily AS (
  SELECT o_orderpriority AS series, CAST(o_orderdate AS DATE) AS trade_date,
    first(o_totalprice ORDER BY o_orderkey) AS price
  FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2
), bounds AS (
  SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM daily
), calendar AS (
  SELECT CAST(g AS DATE) AS trade_date
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
), panel AS (
  SELECT n.series, c.trade_date, d.price
  FROM (SELECT DISTINCT series FROM daily) AS n CROSS JOIN calendar AS c
  LEFT JOIN daily AS d ON d.series = n.series AND d.trade_date = c.trade_date
), filled AS (
  SELECT series, trade_date, CAST(price IS NULL AS TINYINT) AS price_was_null,
    last_value(price IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM panel
), r AS (
  SELECT *,
    avg(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS price_ma_20d,
    ln(price) - ln(lag(price) OVER (PARTITION BY series ORDER BY trade_date)) AS price_log_return
  FROM filled
)
SELECT series, trade_date, price, price_was_null, price_ma_20d, price_log_return,
  CASE WHEN count(price_log_return) OVER w >= 2 THEN stddev_samp(price_log_return) OVER w END
    AS price_log_return_rolling_std_20d
FROM r
WINDOW w AS (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
