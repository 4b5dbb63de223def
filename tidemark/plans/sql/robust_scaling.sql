-- Every measure scaled per series by its median and interquartile range (linear-interpolated quantiles).
WITH p AS (SELECT series
  , quantile_cont(price, [0.25, 0.5, 0.75]) FILTER (WHERE isfinite(price)) AS price_q
  , quantile_cont(open, [0.25, 0.5, 0.75]) FILTER (WHERE isfinite(open)) AS open_q
  , quantile_cont(high, [0.25, 0.5, 0.75]) FILTER (WHERE isfinite(high)) AS high_q
  , quantile_cont(low, [0.25, 0.5, 0.75]) FILTER (WHERE isfinite(low)) AS low_q
  , quantile_cont(volume, [0.25, 0.5, 0.75]) FILTER (WHERE isfinite(volume)) AS volume_q
  FROM daily_bars GROUP BY series)
SELECT b.series, b.trade_date
  , CASE WHEN isfinite(b.price) THEN (b.price - p.price_q[2]) / CASE WHEN p.price_q[3] - p.price_q[1] = 0 THEN 1 ELSE p.price_q[3] - p.price_q[1] END END AS price
  , CASE WHEN isfinite(b.open) THEN (b.open - p.open_q[2]) / CASE WHEN p.open_q[3] - p.open_q[1] = 0 THEN 1 ELSE p.open_q[3] - p.open_q[1] END END AS open
  , CASE WHEN isfinite(b.high) THEN (b.high - p.high_q[2]) / CASE WHEN p.high_q[3] - p.high_q[1] = 0 THEN 1 ELSE p.high_q[3] - p.high_q[1] END END AS high
  , CASE WHEN isfinite(b.low) THEN (b.low - p.low_q[2]) / CASE WHEN p.low_q[3] - p.low_q[1] = 0 THEN 1 ELSE p.low_q[3] - p.low_q[1] END END AS low
  , CASE WHEN isfinite(b.volume) THEN (b.volume - p.volume_q[2]) / CASE WHEN p.volume_q[3] - p.volume_q[1] = 0 THEN 1 ELSE p.volume_q[3] - p.volume_q[1] END END AS volume
FROM daily_bars AS b JOIN p USING (series)
