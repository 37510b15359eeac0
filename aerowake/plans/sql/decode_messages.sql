-- with: decoded_texts
SELECT message_id, parsed,
  icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate,
  heading, on_ground, position_time
FROM decoded_texts WHERE message_id IS NOT NULL
