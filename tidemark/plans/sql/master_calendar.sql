-- Every day between the overall first and last trade date, with its offset from the first.
WITH bounds AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM daily_bars)
SELECT CAST(g AS DATE) AS trade_date, CAST(date_diff('day', lo, CAST(g AS DATE)) AS INTEGER) AS day_index
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
