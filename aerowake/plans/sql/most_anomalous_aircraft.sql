-- with: scored_states
SELECT origin_country,
  row_number() OVER (PARTITION BY origin_country ORDER BY flagged DESC, icao24)::INTEGER AS place,
  icao24, records, flagged, lowest_score
FROM (
  SELECT origin_country, icao24, count(*) AS records, count(*) FILTER (either_flag) AS flagged,
    min(anomaly_score) AS lowest_score
  FROM scored_states GROUP BY ALL HAVING flagged > 0
)
QUALIFY place <= 10
