-- First and last trade date and dated-row count per series, plus an overall row with a null series.
SELECT series, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_dated
FROM daily_bars WHERE trade_date IS NOT NULL GROUP BY series
UNION ALL
SELECT NULL, min(trade_date), max(trade_date), count(*)
FROM daily_bars WHERE trade_date IS NOT NULL
