-- Every distinct measure text of the exports and its value under the export number rule.
WITH texts AS (
  SELECT DISTINCT raw_text FROM (
    SELECT price AS raw_text FROM quote_lines UNION ALL SELECT open FROM quote_lines
    UNION ALL SELECT high FROM quote_lines UNION ALL SELECT low FROM quote_lines
    UNION ALL SELECT volume FROM quote_lines UNION ALL SELECT change_pct FROM quote_lines
  ) WHERE raw_text IS NOT NULL
)
SELECT raw_text, CASE WHEN raw_text IS NULL THEN NULL
    WHEN regexp_matches(replace(replace(raw_text, ',', ''), '%', ''), '[KMBT]$') AND regexp_extract(replace(replace(raw_text, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) <> ''
      THEN CAST(regexp_extract(replace(replace(raw_text, ',', ''), '%', ''), '^(-?\d*\.?\d+)', 1) AS DOUBLE)
        * CASE right(replace(replace(raw_text, ',', ''), '%', ''), 1) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1e12 END
    WHEN regexp_full_match(replace(replace(raw_text, ',', ''), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(replace(raw_text, ',', ''), '%', '') AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(raw_text, ',', ''), '%', '')), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(raw_text, ',', ''), '%', '')), '[+]?(inf|infinity)') THEN CAST('inf' AS DOUBLE)
    WHEN regexp_full_match(lower(replace(replace(raw_text, ',', ''), '%', '')), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE) END AS value FROM texts
