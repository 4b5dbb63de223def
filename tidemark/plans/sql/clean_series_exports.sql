-- Cleaned daily rows per series folder with consistent headers, keeping the change column.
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
), checks AS (
  SELECT series, count(*) AS n_files, count(DISTINCT header) AS n_headers,
    coalesce(bool_and(list_contains(header, 'Date')), false) AS has_date,
    coalesce(bool_and(list_contains(header, 'Change %')), false) AS has_change,
    coalesce(bool_and(list_contains(header, 'Vol.')), false) AS has_volume
  FROM files_read GROUP BY series
), winners AS (
  SELECT series, parsed_date, arg_min(file_id, (file_name, line_no)) AS file_id,
    arg_min(line_no, (file_name, line_no)) AS line_no, count(DISTINCT (file_id, line_no)) AS n_candidates
  FROM lines GROUP BY series, parsed_date
), won AS (
  SELECT l.* FROM lines AS l JOIN winners AS w
    ON l.series = w.series AND l.file_id = w.file_id AND l.line_no = w.line_no
)
SELECT w.series, w.parsed_date AS trade_date, CASE WHEN w.price IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.price, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.price, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.price, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.price, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.price, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.price, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.price, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.price, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.price, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS price, CASE WHEN w.open IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.open, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.open, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.open, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.open, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.open, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.open, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.open, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.open, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.open, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS open, CASE WHEN w.high IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.high, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.high, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.high, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.high, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.high, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.high, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.high, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.high, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.high, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS high, CASE WHEN w.low IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.low, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.low, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.low, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.low, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.low, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.low, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.low, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.low, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.low, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS low,
  CASE WHEN c.has_volume THEN CASE WHEN w.volume IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.volume, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.volume, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.volume, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.volume, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.volume, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.volume, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.volume, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.volume, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.volume, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END END AS volume,
  CASE WHEN c.has_change THEN CASE WHEN w.change_pct IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(w.change_pct, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(w.change_pct, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(w.change_pct, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(w.change_pct, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(w.change_pct, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(w.change_pct, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.change_pct, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.change_pct, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(w.change_pct, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END END AS change_pct
FROM won AS w JOIN checks AS c USING (series)
WHERE c.n_headers = 1 AND c.has_date
