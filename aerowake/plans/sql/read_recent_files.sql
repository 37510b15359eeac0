-- with: decoded_texts
WITH newest AS (
  SELECT folder, file_id FROM landing_files WHERE file_name LIKE 'part-%.json'
  QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_id DESC) <= 5
)
SELECT folder, file_id, line_no,
  icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate,
  heading, on_ground, position_time
FROM newest JOIN decoded_texts USING (file_id)
QUALIFY bool_and(parsed) OVER (PARTITION BY file_id)
