-- Series dates exported with two or more distinct raw versions, and the winning line.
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
SELECT series, parsed_date AS trade_date, count(*) AS n_lines,
  count(DISTINCT {'p': price, 'o': open, 'h': high, 'l': low, 'v': volume}) AS n_versions,
  arg_min(file_id, (file_name, line_no)) AS winner_file_id,
  arg_min(line_no, (file_name, line_no)) AS winner_line_no,
  first(price ORDER BY file_name, line_no) AS winner_price
FROM lines WHERE parsed_date IS NOT NULL
GROUP BY series, parsed_date HAVING count(DISTINCT {'p': price, 'o': open, 'h': high, 'l': low, 'v': volume}) >= 2
