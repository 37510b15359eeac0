-- with: clean_states, clean_messages
SELECT icao24, callsign, position_time, latitude, longitude, baro_altitude, velocity,
  CASE WHEN message_id IS NULL THEN 'kept'
    WHEN count(state_id) OVER (PARTITION BY icao24) > 0 THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM (FROM clean_states UNION ALL BY NAME FROM clean_messages)
WHERE position_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24
  ORDER BY position_time DESC, state_id DESC NULLS LAST, message_id DESC) = 1
