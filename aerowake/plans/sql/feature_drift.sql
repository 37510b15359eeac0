-- with: trainable_states, complete_models
WITH scaled AS (
  SELECT make_timestamp(floor(epoch(received_at) / 3600)::BIGINT * 3600 * 1000000) AS hour_start,
    unnest(['baro_altitude', 'velocity', 'vertical_rate', 'heading', 'longitude', 'latitude'])
      AS feature,
    (unnest([baro_altitude, velocity, vertical_rate, heading, longitude, latitude])
      - unnest(feature_means)) / unnest(feature_scales) AS z
  FROM trainable_states JOIN complete_models ON recency = 1
)
SELECT hour_start, feature, count(*) AS records, avg(z) AS scaled_mean, stddev_pop(z) AS scaled_sd,
  count(*) FILTER (abs(z) > 3) AS far_out
FROM scaled GROUP BY ALL
