-- with: clean_states
WITH placed AS (
  SELECT * REPLACE (if(longitude = 180, -180, longitude) AS longitude)
  FROM clean_states WHERE on_globe
), fields AS (
  SELECT floor(latitude * 16)::INTEGER AS field_y, floor(longitude * 16)::INTEGER AS field_x,
    avg(latitude) AS north, avg(longitude) AS east
  FROM placed WHERE on_ground GROUP BY ALL HAVING count(DISTINCT icao24) >= 2
)
SELECT state_id, icao24, baro_altitude, field_y, field_x,
  CASE WHEN north IS NOT NULL THEN 2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(north - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(north))
    * pow(sin(radians(east - longitude) / 2), 2)))) END AS distance_m
FROM (FROM placed WHERE low_altitude) LEFT JOIN fields ON true
QUALIFY row_number() OVER (PARTITION BY state_id ORDER BY distance_m, field_y, field_x) = 1
