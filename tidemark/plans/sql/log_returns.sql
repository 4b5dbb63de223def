-- One-day log return of every measure on the aligned panel (ln 0 = -inf, ln of a negative = NaN).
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
  , ln(price) - ln(lag(price) OVER (PARTITION BY series ORDER BY trade_date)) AS price_log_return
  , ln(open) - ln(lag(open) OVER (PARTITION BY series ORDER BY trade_date)) AS open_log_return
  , ln(high) - ln(lag(high) OVER (PARTITION BY series ORDER BY trade_date)) AS high_log_return
  , ln(low) - ln(lag(low) OVER (PARTITION BY series ORDER BY trade_date)) AS low_log_return
  , ln(volume) - ln(lag(volume) OVER (PARTITION BY series ORDER BY trade_date)) AS volume_log_return
FROM panel
