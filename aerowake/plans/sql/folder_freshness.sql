SELECT folder, count(written) AS files, max(written) AS newest_at,
  strftime(max(written), '%H:%M:%S') AS newest_clock
FROM (
  SELECT folder, if(file_name LIKE '.%', NULL, make_timestamp(epoch_us(modified_at))) AS written
  FROM landing_files
)
GROUP BY folder
