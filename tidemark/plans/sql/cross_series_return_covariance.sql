-- Covariance of daily log returns of forward-filled prices for every pair of series, diagonal included.
WITH bounds AS (
  SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM daily_bars
), calendar AS (
  SELECT CAST(g AS DATE) AS trade_date
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
), names AS (
  SELECT DISTINCT series FROM daily_bars
), filled AS (
  SELECT n.series, c.trade_date, last_value(b.price IGNORE NULLS) OVER (PARTITION BY n.series ORDER BY c.trade_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM names AS n CROSS JOIN calendar AS c
  LEFT JOIN daily_bars AS b ON b.series = n.series AND b.trade_date = c.trade_date
), r AS (
  SELECT series, trade_date,
    ln(price) - ln(lag(price) OVER (PARTITION BY series ORDER BY trade_date)) AS r
  FROM filled
), stats AS (
  SELECT a.series AS series_a, b.series AS series_b, count(*) AS n, covar_samp(a.r, b.r) AS covariance
  FROM r AS a JOIN r AS b ON a.trade_date = b.trade_date AND a.series <= b.series
  WHERE isfinite(a.r) AND isfinite(b.r)
  GROUP BY 1, 2
)
SELECT x.series AS series_a, y.series AS series_b, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 2 THEN s.covariance END AS covariance
FROM names AS x JOIN names AS y ON x.series <= y.series
LEFT JOIN stats AS s ON s.series_a = x.series AND s.series_b = y.series
