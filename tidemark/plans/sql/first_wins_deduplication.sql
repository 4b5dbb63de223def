-- The winning line per series and parsed date (first file name, then line), and the competing lines.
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
), winners AS (
  SELECT series, parsed_date, arg_min(file_id, (file_name, line_no)) AS file_id,
    arg_min(line_no, (file_name, line_no)) AS line_no, count(DISTINCT (file_id, line_no)) AS n_candidates
  FROM lines GROUP BY series, parsed_date
), won AS (
  SELECT l.* FROM lines AS l JOIN winners AS w
    ON l.series = w.series AND l.file_id = w.file_id AND l.line_no = w.line_no
)
SELECT series, parsed_date, file_id, line_no, n_candidates FROM winners
