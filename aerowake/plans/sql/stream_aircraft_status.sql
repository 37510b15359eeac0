-- with: clean_messages
SELECT icao24, callsign, position_time, latitude, longitude, baro_altitude,
  count(*) OVER (PARTITION BY icao24) AS records,
  count(*) FILTER (rule_based_anomaly) OVER (PARTITION BY icao24) AS rule_flagged
FROM clean_messages
QUALIFY row_number() OVER (
  PARTITION BY icao24 ORDER BY position_time DESC NULLS LAST, message_id DESC) = 1
