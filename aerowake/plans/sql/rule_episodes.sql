-- with: clean_states
WITH rule_hits AS (
  SELECT icao24, position_time, 'descent' AS rule_name, vertical_rate AS observed
  FROM clean_states WHERE rapid_descent
  UNION ALL
  SELECT icao24, position_time, 'low', baro_altitude FROM clean_states WHERE low_altitude
  UNION ALL
  SELECT icao24, position_time, 'fast', velocity FROM clean_states WHERE overspeed
), steps AS (
  SELECT *, position_time - lag(position_time) OVER (
    PARTITION BY icao24, rule_name ORDER BY position_time) > 60 AS starts_episode
  FROM rule_hits WHERE position_time IS NOT NULL
), episodes AS (
  SELECT *, count(*) FILTER (starts_episode) OVER (
    PARTITION BY icao24, rule_name ORDER BY position_time) AS episode
  FROM steps
)
SELECT icao24, rule_name, min(position_time) AS start_time, max(position_time) AS end_time,
  count(*) AS hits, if(rule_name = 'fast', max(observed), min(observed)) AS worst_value
FROM episodes GROUP BY icao24, rule_name, episode
