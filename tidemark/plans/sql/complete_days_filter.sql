-- Panel rows of the days on which every series has every measure it carries.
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
), carried AS (
  SELECT series, count(price) > 0 AS c_price, count(open) > 0 AS c_open, count(high) > 0 AS c_high,
         count(low) > 0 AS c_low, count(volume) > 0 AS c_volume
  FROM daily_bars GROUP BY series
), rows_ok AS (
  SELECT p.*, ((NOT c_price OR price IS NOT NULL) AND (NOT c_open OR open IS NOT NULL)
     AND (NOT c_high OR high IS NOT NULL) AND (NOT c_low OR low IS NOT NULL)
     AND (NOT c_volume OR volume IS NOT NULL)) AS ok
  FROM panel AS p JOIN carried USING (series)
)
SELECT series, trade_date, price, open, high, low, volume FROM rows_ok
WHERE trade_date IN (SELECT trade_date FROM rows_ok GROUP BY trade_date HAVING bool_and(ok))
