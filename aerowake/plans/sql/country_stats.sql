-- with: clean_states
SELECT origin_country, count(*) AS active_flights,
  coalesce(round(try_cast(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
    avg(velocity)) AS avg_velocity,
  round(avg(baro_altitude)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_altitude,
  count(DISTINCT icao24) AS aircraft,
  round((avg(velocity) FILTER (NOT isnan(velocity)))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
    AS avg_known_velocity
FROM clean_states GROUP BY origin_country
