-- with: scored_states
SELECT *, if(is_anomaly, 220, 30) AS color_r, if(is_anomaly, 50, 130) AS color_g,
  if(is_anomaly, 50, 230) AS color_b
FROM (
  SELECT state_id, latitude, longitude, callsign, origin_country, baro_altitude, velocity,
    callsign IS NOT NULL AND bool_or(either_flag) OVER (PARTITION BY callsign) AS is_anomaly
  FROM scored_states
)
