-- with: clean_states
WITH fixes AS (
  SELECT * FROM clean_states WHERE position_time IS NOT NULL AND NOT on_ground AND on_globe
), pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b,
    least(a.position_time, b.position_time) AS earlier_time,
    2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
  FROM (SELECT *, position_time + unnest(range(-5, 6)) AS near_time FROM fixes) AS a
  JOIN fixes AS b ON b.position_time = a.near_time
  WHERE a.icao24 < b.icao24 AND abs(a.baro_altitude - b.baro_altitude) <= 150
)
SELECT icao24_a, icao24_b, count(*) AS close_pairs, min(earlier_time) AS first_time,
  min(distance_m) AS min_distance_m
FROM pairs WHERE distance_m <= 2000 GROUP BY ALL
