-- Every distinct exported date text, its month/day/year date, and how many lines hold it.
SELECT trade_date AS date_text,
  CASE WHEN regexp_full_match(trade_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN CAST(try_strptime(trade_date, '%m/%d/%Y') AS DATE) END AS parsed,
  count(*) AS n_lines
FROM quote_lines WHERE trade_date IS NOT NULL GROUP BY trade_date
