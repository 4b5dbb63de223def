-- Every measure rescaled per series to [0, 1] by its finite minimum and maximum.
WITH p AS (SELECT series
  , min(price) FILTER (WHERE isfinite(price)) AS price_lo, max(price) FILTER (WHERE isfinite(price)) AS price_hi
  , min(open) FILTER (WHERE isfinite(open)) AS open_lo, max(open) FILTER (WHERE isfinite(open)) AS open_hi
  , min(high) FILTER (WHERE isfinite(high)) AS high_lo, max(high) FILTER (WHERE isfinite(high)) AS high_hi
  , min(low) FILTER (WHERE isfinite(low)) AS low_lo, max(low) FILTER (WHERE isfinite(low)) AS low_hi
  , min(volume) FILTER (WHERE isfinite(volume)) AS volume_lo, max(volume) FILTER (WHERE isfinite(volume)) AS volume_hi
  FROM daily_bars GROUP BY series)
SELECT b.series, b.trade_date
  , CASE WHEN isfinite(b.price) THEN (b.price - p.price_lo) / CASE WHEN p.price_hi = p.price_lo THEN 1 ELSE p.price_hi - p.price_lo END END AS price
  , CASE WHEN isfinite(b.open) THEN (b.open - p.open_lo) / CASE WHEN p.open_hi = p.open_lo THEN 1 ELSE p.open_hi - p.open_lo END END AS open
  , CASE WHEN isfinite(b.high) THEN (b.high - p.high_lo) / CASE WHEN p.high_hi = p.high_lo THEN 1 ELSE p.high_hi - p.high_lo END END AS high
  , CASE WHEN isfinite(b.low) THEN (b.low - p.low_lo) / CASE WHEN p.low_hi = p.low_lo THEN 1 ELSE p.low_hi - p.low_lo END END AS low
  , CASE WHEN isfinite(b.volume) THEN (b.volume - p.volume_lo) / CASE WHEN p.volume_hi = p.volume_lo THEN 1 ELSE p.volume_hi - p.volume_lo END END AS volume
FROM daily_bars AS b JOIN p USING (series)
