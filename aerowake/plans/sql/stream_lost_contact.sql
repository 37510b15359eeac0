-- with: clean_messages
SELECT icao24, position_time, latitude, longitude, baro_altitude
FROM clean_messages WHERE position_time IS NOT NULL
WINDOW track AS (PARTITION BY icao24 ORDER BY position_time, message_id)
QUALIFY NOT on_ground AND coalesce(lead(position_time) OVER track - position_time > 300, true)
  AND max(position_time) OVER () - position_time > 360
