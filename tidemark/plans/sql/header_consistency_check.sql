-- Per series folder: files, distinct headers, Date and Change % presence, and status.
WITH files_read AS (
  SELECT file_id, folder AS series, file_name, modified_at,
    CASE WHEN starts_with(header[1], chr(65279)) THEN list_prepend(substr(header[1], 2), header[2:]) ELSE header END AS header
  FROM export_files
  WHERE folder <> '' AND strpos(folder, '/') = 0 AND lower(file_name) LIKE '%.csv'
), checks AS (
  SELECT series, count(*) AS n_files, count(DISTINCT header) AS n_headers,
    coalesce(bool_and(list_contains(header, 'Date')), false) AS has_date,
    coalesce(bool_and(list_contains(header, 'Change %')), false) AS has_change,
    coalesce(bool_and(list_contains(header, 'Vol.')), false) AS has_volume
  FROM files_read GROUP BY series
)
SELECT series, n_files, n_headers, has_date, has_change,
  CASE WHEN n_headers > 1 THEN 'mixed_headers' WHEN NOT has_date THEN 'no_date' ELSE 'ok' END AS status
FROM checks
