-- with: clean_states
SELECT row_number() OVER (ORDER BY count(*) DESC, origin_country)::INTEGER AS place,
  origin_country, count(*) AS flight_count
FROM clean_states WHERE origin_country IS NOT NULL
GROUP BY origin_country
QUALIFY place <= 10
