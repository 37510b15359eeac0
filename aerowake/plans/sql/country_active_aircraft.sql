-- with: clean_states
SELECT make_timestamp(floor(epoch(received_at) / 3600)::BIGINT * 3600 * 1000000) AS hour_start,
  origin_country, count(*) AS records, count(DISTINCT icao24) AS aircraft,
  count(DISTINCT icao24) FILTER (NOT on_ground) AS airborne_aircraft
FROM clean_states GROUP BY ALL
