-- with: clean_messages
SELECT origin_country, count(*) AS active_flights,
  coalesce(round(try_cast(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
    avg(velocity)) AS avg_velocity,
  round(avg(baro_altitude)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_altitude
FROM clean_messages GROUP BY origin_country
