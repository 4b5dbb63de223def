-- The five most recent dated rows per series, recency 1 for the latest.
SELECT series, trade_date, CAST(recency AS INTEGER) AS recency, price, open, high, low, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY trade_date DESC) AS recency
  FROM daily_bars WHERE trade_date IS NOT NULL
) WHERE recency <= 5
