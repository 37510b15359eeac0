-- with: scored_states
SELECT *, count(*) AS records
FROM (
  SELECT icao24, callsign, bool_or(either_flag) OVER (PARTITION BY icao24) AS by_address,
    callsign IS NOT NULL AND bool_or(either_flag) OVER (PARTITION BY callsign) AS by_callsign
  FROM scored_states
)
WHERE by_address <> by_callsign
GROUP BY ALL
