-- with: decoded_texts
WITH contents AS (
  SELECT file_id, count(*) AS lines, bool_and(parsed) AS intact FROM decoded_texts GROUP BY file_id
), judged AS (
  SELECT file_id, folder, lines,
    CASE WHEN file_name NOT LIKE 'part-%.json' THEN 'ignored'
      WHEN lines IS NULL THEN 'empty'
      WHEN NOT intact THEN 'corrupt'
      WHEN row_number() OVER (PARTITION BY folder, file_text, file_name LIKE 'part-%.json'
        ORDER BY modified_at, file_id) > 1 THEN 'replay'
      ELSE 'loaded' END AS status
  FROM landing_files LEFT JOIN contents USING (file_id)
)
SELECT file_id, folder, status, if(status = 'loaded', lines, 0) AS records FROM judged
