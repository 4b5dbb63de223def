-- Every measure standardised per series on its finite values (population sd, zero sd replaced by 1).
WITH p AS (SELECT series
  , avg(price) FILTER (WHERE isfinite(price)) AS price_m, stddev_pop(price) FILTER (WHERE isfinite(price)) AS price_s
  , avg(open) FILTER (WHERE isfinite(open)) AS open_m, stddev_pop(open) FILTER (WHERE isfinite(open)) AS open_s
  , avg(high) FILTER (WHERE isfinite(high)) AS high_m, stddev_pop(high) FILTER (WHERE isfinite(high)) AS high_s
  , avg(low) FILTER (WHERE isfinite(low)) AS low_m, stddev_pop(low) FILTER (WHERE isfinite(low)) AS low_s
  , avg(volume) FILTER (WHERE isfinite(volume)) AS volume_m, stddev_pop(volume) FILTER (WHERE isfinite(volume)) AS volume_s
  FROM daily_bars GROUP BY series)
SELECT b.series, b.trade_date
  , CASE WHEN isfinite(b.price) THEN (b.price - p.price_m) / CASE WHEN p.price_s = 0 THEN 1 ELSE p.price_s END END AS price
  , CASE WHEN isfinite(b.open) THEN (b.open - p.open_m) / CASE WHEN p.open_s = 0 THEN 1 ELSE p.open_s END END AS open
  , CASE WHEN isfinite(b.high) THEN (b.high - p.high_m) / CASE WHEN p.high_s = 0 THEN 1 ELSE p.high_s END END AS high
  , CASE WHEN isfinite(b.low) THEN (b.low - p.low_m) / CASE WHEN p.low_s = 0 THEN 1 ELSE p.low_s END END AS low
  , CASE WHEN isfinite(b.volume) THEN (b.volume - p.volume_m) / CASE WHEN p.volume_s = 0 THEN 1 ELSE p.volume_s END END AS volume
FROM daily_bars AS b JOIN p USING (series)
