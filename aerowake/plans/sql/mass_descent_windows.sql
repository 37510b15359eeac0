-- with: clean_states
WITH rates AS (
  SELECT make_timestamp(window_epoch * 1000000) AS window_start,
    floor(latitude / 10)::INTEGER AS cell_y, floor(longitude / 10)::INTEGER AS cell_x, icao24,
    avg(vertical_rate) AS rate
  FROM clean_states
  WHERE position_time IS NOT NULL AND NOT on_ground AND NOT isnan(vertical_rate) AND on_globe
  GROUP BY ALL
)
SELECT window_start, cell_y, cell_x, count(*) AS aircraft,
  count(*) FILTER (rate < -2) AS descending, count(*) FILTER (rate > 2) AS climbing,
  if(descending > climbing, 'descent', 'climb') AS trend
FROM rates GROUP BY window_start, cell_y, cell_x
HAVING greatest(descending, climbing) >= 2 AND greatest(descending, climbing) > aircraft / 2
