-- Rolling sample variance over 20 to 730 rows, null with fewer than two values.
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
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS price_rolling_var_20d
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS price_rolling_var_50d
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS price_rolling_var_200d
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS price_rolling_var_365d
  , CASE WHEN count(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(price) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS price_rolling_var_730d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS open_rolling_var_20d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS open_rolling_var_50d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS open_rolling_var_200d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS open_rolling_var_365d
  , CASE WHEN count(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(open) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS open_rolling_var_730d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS high_rolling_var_20d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS high_rolling_var_50d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS high_rolling_var_200d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS high_rolling_var_365d
  , CASE WHEN count(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(high) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS high_rolling_var_730d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS low_rolling_var_20d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS low_rolling_var_50d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS low_rolling_var_200d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS low_rolling_var_365d
  , CASE WHEN count(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(low) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS low_rolling_var_730d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_20d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_50d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_200d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_365d
  , CASE WHEN count(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) >= 2 THEN var_samp(volume) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS volume_rolling_var_730d
FROM panel
