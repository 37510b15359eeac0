-- with: clean_messages
WITH RECURSIVE rule_hits AS (
  SELECT message_id, icao24, position_time, 'descent' AS rule_name, vertical_rate AS observed
  FROM clean_messages WHERE rapid_descent
  UNION ALL
  SELECT message_id, icao24, position_time, 'low', baro_altitude FROM clean_messages WHERE low_altitude
  UNION ALL
  SELECT message_id, icao24, position_time, 'fast', velocity FROM clean_messages WHERE overspeed
), alerts AS (
  SELECT * FROM rule_hits WHERE position_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, rule_name ORDER BY position_time, message_id) = 1
  UNION ALL
  SELECT hit.* FROM alerts JOIN rule_hits AS hit USING (icao24, rule_name)
  WHERE hit.position_time >= alerts.position_time + 300
  QUALIFY row_number() OVER (
    PARTITION BY icao24, rule_name ORDER BY hit.position_time, hit.message_id) = 1
)
SELECT message_id, rule_name, icao24, position_time, observed FROM alerts
