-- Per series with lines: files, lines, unreadable dates, repeated-date lines, null and junk prices, date range.
WITH files_read AS (
  SELECT file_id, folder AS series, file_name, modified_at,
    CASE WHEN starts_with(header[1], chr(65279)) THEN list_prepend(substr(header[1], 2), header[2:]) ELSE header END AS header
  FROM export_files
  WHERE folder <> '' AND strpos(folder, '/') = 0 AND lower(file_name) LIKE '%.csv'
), lines AS (
  SELECT DISTINCT q.file_id, q.line_no, f.series, f.file_name, f.modified_at, q.trade_date, q.price, q.open, q.high,
    q.low, q.volume, q.change_pct,
    CASE WHEN regexp_full_match(q.trade_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN CAST(try_strptime(q.trade_date, '%m/%d/%Y') AS DATE) END AS parsed_date
  FROM quote_lines AS q JOIN files_read AS f USING (file_id)
)
SELECT series, count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
  count(*) FILTER (WHERE parsed_date IS NULL) AS bad_dates,
  count(parsed_date) - count(DISTINCT parsed_date) AS dup_date_lines,
  count(*) FILTER (WHERE price IS NULL) AS null_prices,
  count(*) FILTER (WHERE price IS NOT NULL AND (CASE WHEN price IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(price, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(price, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(price, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(price, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(price, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(price, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(price, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(price, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(price, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END) IS NULL) AS bad_prices,
  min(parsed_date) AS first_date, max(parsed_date) AS last_date
FROM lines GROUP BY series
