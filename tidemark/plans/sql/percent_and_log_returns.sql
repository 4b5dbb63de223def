-- Percent and log returns, and the log return of the percent return.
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
), r AS (SELECT *
  , price / lag(price) OVER (PARTITION BY series ORDER BY trade_date) - 1 AS price_percent_return, ln(price) - ln(lag(price) OVER (PARTITION BY series ORDER BY trade_date)) AS price_log_return
  , open / lag(open) OVER (PARTITION BY series ORDER BY trade_date) - 1 AS open_percent_return, ln(open) - ln(lag(open) OVER (PARTITION BY series ORDER BY trade_date)) AS open_log_return
  , high / lag(high) OVER (PARTITION BY series ORDER BY trade_date) - 1 AS high_percent_return, ln(high) - ln(lag(high) OVER (PARTITION BY series ORDER BY trade_date)) AS high_log_return
  , low / lag(low) OVER (PARTITION BY series ORDER BY trade_date) - 1 AS low_percent_return, ln(low) - ln(lag(low) OVER (PARTITION BY series ORDER BY trade_date)) AS low_log_return
  , volume / lag(volume) OVER (PARTITION BY series ORDER BY trade_date) - 1 AS volume_percent_return, ln(volume) - ln(lag(volume) OVER (PARTITION BY series ORDER BY trade_date)) AS volume_log_return
FROM panel)
SELECT series, trade_date, price, open, high, low, volume
  , price_percent_return, price_log_return, ln(price_percent_return) - ln(lag(price_percent_return) OVER (PARTITION BY series ORDER BY trade_date)) AS price_percent_return_log_return
  , open_percent_return, open_log_return, ln(open_percent_return) - ln(lag(open_percent_return) OVER (PARTITION BY series ORDER BY trade_date)) AS open_percent_return_log_return
  , high_percent_return, high_log_return, ln(high_percent_return) - ln(lag(high_percent_return) OVER (PARTITION BY series ORDER BY trade_date)) AS high_percent_return_log_return
  , low_percent_return, low_log_return, ln(low_percent_return) - ln(lag(low_percent_return) OVER (PARTITION BY series ORDER BY trade_date)) AS low_percent_return_log_return
  , volume_percent_return, volume_log_return, ln(volume_percent_return) - ln(lag(volume_percent_return) OVER (PARTITION BY series ORDER BY trade_date)) AS volume_percent_return_log_return
FROM r
