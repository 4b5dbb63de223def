-- Interior gaps on the straight line between the neighbouring observations.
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
), pos AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY trade_date) AS p FROM panel), nb AS (SELECT series, trade_date, p
  , price, last_value(CASE WHEN price IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_p0, last_value(price IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_y0, first_value(CASE WHEN price IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price_p1, first_value(price IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS price_y1
  , open, last_value(CASE WHEN open IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_p0, last_value(open IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_y0, first_value(CASE WHEN open IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS open_p1, first_value(open IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS open_y1
  , high, last_value(CASE WHEN high IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high_p0, last_value(high IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high_y0, first_value(CASE WHEN high IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS high_p1, first_value(high IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS high_y1
  , low, last_value(CASE WHEN low IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS low_p0, last_value(low IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS low_y0, first_value(CASE WHEN low IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low_p1, first_value(low IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low_y1
  , volume, last_value(CASE WHEN volume IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_p0, last_value(volume IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_y0, first_value(CASE WHEN volume IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS volume_p1, first_value(volume IGNORE NULLS) OVER (PARTITION BY series ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS volume_y1
FROM pos)
SELECT series, trade_date
  , CASE WHEN price IS NOT NULL THEN price WHEN price_p0 IS NOT NULL AND price_p1 IS NOT NULL THEN price_y0 + (price_y1 - price_y0) * (p - price_p0) / (price_p1 - price_p0) END AS price
  , CASE WHEN open IS NOT NULL THEN open WHEN open_p0 IS NOT NULL AND open_p1 IS NOT NULL THEN open_y0 + (open_y1 - open_y0) * (p - open_p0) / (open_p1 - open_p0) END AS open
  , CASE WHEN high IS NOT NULL THEN high WHEN high_p0 IS NOT NULL AND high_p1 IS NOT NULL THEN high_y0 + (high_y1 - high_y0) * (p - high_p0) / (high_p1 - high_p0) END AS high
  , CASE WHEN low IS NOT NULL THEN low WHEN low_p0 IS NOT NULL AND low_p1 IS NOT NULL THEN low_y0 + (low_y1 - low_y0) * (p - low_p0) / (low_p1 - low_p0) END AS low
  , CASE WHEN volume IS NOT NULL THEN volume WHEN volume_p0 IS NOT NULL AND volume_p1 IS NOT NULL THEN volume_y0 + (volume_y1 - volume_y0) * (p - volume_p0) / (volume_p1 - volume_p0) END AS volume
FROM nb
