-- CSV files the folder loader reads, their series, order within the series and header.
WITH files_read AS (
  SELECT file_id, folder AS series, file_name, modified_at,
    CASE WHEN starts_with(header[1], chr(65279)) THEN list_prepend(substr(header[1], 2), header[2:]) ELSE header END AS header
  FROM export_files
  WHERE folder <> '' AND strpos(folder, '/') = 0 AND lower(file_name) LIKE '%.csv'
)
SELECT file_id, series, file_name,
  CAST(row_number() OVER (PARTITION BY series ORDER BY file_name, file_id) AS INTEGER) AS file_order, header
FROM files_read
