-- with: clean_states
SELECT state_id, icao24, rapid_descent, low_altitude, overspeed, rule_based_anomaly
FROM clean_states
