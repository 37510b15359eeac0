-- with: clean_states
WITH matches AS (
  SELECT search_text, country
  FROM (SELECT DISTINCT coalesce(search_text, '') AS search_text FROM dashboard_refreshes),
    (SELECT DISTINCT origin_country AS country FROM clean_states)
  WHERE search_text = '' OR try(regexp_matches(country, search_text, 'i'))
)
SELECT search_text,
  row_number() OVER (PARTITION BY search_text ORDER BY received_at DESC, state_id DESC)::INTEGER
    AS place,
  state_id, make_timestamp(epoch_us(received_at)) AS received_at,
  icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate,
  heading, on_ground, position_time
FROM matches JOIN clean_states ON country IS NOT DISTINCT FROM origin_country
QUALIFY place <= 50
