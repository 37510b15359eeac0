-- with: clean_states
WITH RECURSIVE hot AS (
  SELECT floor(latitude * 4)::INTEGER AS cell_y,
    floor(if(longitude = 180, -180, longitude) * 4)::INTEGER AS cell_x, count(*) AS alerts
  FROM clean_states WHERE on_globe AND rule_based_anomaly GROUP BY ALL HAVING alerts >= 3
), links AS (
  SELECT [a.cell_y, a.cell_x] AS here, [b.cell_y, b.cell_x] AS there
  FROM hot AS a JOIN hot AS b
    ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
), reach AS (
  SELECT here AS cell, here AS origin FROM links
  UNION
  SELECT there, origin FROM reach JOIN links ON here = cell
)
SELECT hot.*, spot[1] AS spot_y, spot[2] AS spot_x, count(*) OVER (PARTITION BY spot) AS spot_cells,
  sum(alerts) OVER (PARTITION BY spot)::BIGINT AS spot_alerts
FROM hot JOIN (SELECT cell, min(origin) AS spot FROM reach GROUP BY cell) ON cell = [cell_y, cell_x]
