-- with: clean_states
WITH ranked AS (
  SELECT window_epoch, origin_country, count(*) AS flight_count,
    row_number() OVER (PARTITION BY window_epoch ORDER BY count(*) DESC, origin_country) AS place,
    count(*) / sum(count(*)) OVER (PARTITION BY window_epoch) AS share
  FROM clean_states WHERE position_time IS NOT NULL AND origin_country IS NOT NULL
  GROUP BY window_epoch, origin_country
)
SELECT make_timestamp(own.window_epoch * 1000000) AS window_start, own.place::INTEGER AS place,
  own.origin_country, own.flight_count, own.share, earlier.place::INTEGER AS previous_place
FROM ranked AS own LEFT JOIN ranked AS earlier
  ON earlier.origin_country = own.origin_country AND earlier.window_epoch = own.window_epoch - 120
WHERE own.place <= 10
