-- Correlation of forward-filled daily prices for every pair of series (days with both non-null, not NaN).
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
), stats AS (
  SELECT a.series AS series_a, b.series AS series_b, count(*) AS n,
    regr_sxy(b.price, a.price) AS sxy, regr_sxx(b.price, a.price) AS sxx, regr_syy(b.price, a.price) AS syy
  FROM filled AS a JOIN filled AS b ON a.trade_date = b.trade_date AND a.series < b.series
  WHERE a.price IS NOT NULL AND NOT isnan(a.price) AND b.price IS NOT NULL AND NOT isnan(b.price)
  GROUP BY 1, 2
)
SELECT x.series AS series_a, y.series AS series_b, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 2 AND s.sxx <> 0 AND s.syy <> 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS correlation
FROM names AS x JOIN names AS y ON x.series < y.series
LEFT JOIN stats AS s ON s.series_a = x.series AND s.series_b = y.series
