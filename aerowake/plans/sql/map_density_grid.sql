-- with: clean_states
SELECT cell_degrees, floor(latitude / cell_degrees)::INTEGER AS cell_y,
  floor(longitude / cell_degrees)::INTEGER AS cell_x, count(*) AS records,
  count(DISTINCT icao24) AS aircraft, count(*) FILTER (rule_based_anomaly) AS rule_flagged,
  avg(baro_altitude) AS avg_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM clean_states WHERE on_globe)
GROUP BY ALL
