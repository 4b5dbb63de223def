-- Rolling std and variance over 5 rows with at least 3 values.
WITH bounds AS (
  SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM daily_bars
), calendar AS (
  SELECT CAST(g AS DATE) AS trade_date
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
), names AS (
  SELECT DISTINCT series FROM daily_bars
), panel AS (
  SELECT n.series, c.trade_date, b.price, b.open, b.high, b.low, b.volume
  FROM names AS n CROSS JOIN calendar AS c
  LEFT JOIN daily_bars AS b ON b.series = n.series AND b.trade_date = c.trade_date
)
SELECT *
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN stddev_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS price_rolling_std_5d
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS price_rolling_var_5d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN stddev_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS open_rolling_std_5d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS open_rolling_var_5d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN stddev_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS high_rolling_std_5d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS high_rolling_var_5d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN stddev_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS low_rolling_std_5d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS low_rolling_var_5d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN stddev_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS volume_rolling_std_5d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) >= 3 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_5d
FROM panel
