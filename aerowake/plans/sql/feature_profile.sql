SELECT trim(origin_country, ' ') AS origin_country, feature, count(*) AS records,
  count(*) - count(value) AS null_values, count(*) FILTER (isnan(value)) AS nan_values,
  min(value) FILTER (NOT isnan(value)) AS min_value,
  max(value) FILTER (NOT isnan(value)) AS max_value,
  avg(value) FILTER (NOT isnan(value)) AS mean_value
FROM flight_states UNPIVOT INCLUDE NULLS (
  value FOR feature IN (baro_altitude, velocity, vertical_rate, heading, longitude, latitude))
GROUP BY 1, 2
