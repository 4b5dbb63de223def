-- Every series on every calendar day; measures null where the series has no row.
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
SELECT * FROM panel
