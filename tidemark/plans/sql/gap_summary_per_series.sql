-- Missing price days per series: total, leading, trailing and the longest interior gap.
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
), pos AS (
  SELECT series, price, row_number() OVER (PARTITION BY series ORDER BY trade_date) - 1 AS p FROM panel
), obs AS (
  SELECT series, p, p - lag(p) OVER (PARTITION BY series ORDER BY p) - 1 AS gap FROM pos WHERE price IS NOT NULL
), per AS (
  SELECT series, count(*) AS n_days, count(*) FILTER (WHERE price IS NULL) AS n_missing FROM pos GROUP BY series
), o AS (
  SELECT series, min(p) AS first_p, max(p) AS last_p, max(gap) AS gap FROM obs GROUP BY series
)
SELECT per.series, per.n_days, per.n_missing,
  CAST(coalesce(o.first_p, per.n_days) AS BIGINT) AS leading_missing,
  CAST(coalesce(per.n_days - 1 - o.last_p, 0) AS BIGINT) AS trailing_missing,
  CAST(coalesce(o.gap, 0) AS BIGINT) AS longest_interior_gap
FROM per LEFT JOIN o USING (series)
