WITH RECURSIVE uses AS (
  SELECT DISTINCT icao24, trim(callsign, ' ') AS name FROM flight_states
  WHERE icao24 IS NOT NULL AND name <> ''
), links AS (
  SELECT DISTINCT a.icao24 AS here, b.icao24 AS there FROM uses AS a JOIN uses AS b USING (name)
), reach AS (
  SELECT here AS icao24, here AS origin FROM links GROUP BY here HAVING here = min(there)
  UNION
  SELECT there, origin FROM reach JOIN links ON here = icao24 WHERE there > origin
), members AS (
  SELECT icao24, min(origin) AS group_icao24 FROM reach GROUP BY icao24
)
SELECT * FROM members JOIN (
  SELECT group_icao24, count(DISTINCT icao24) AS group_aircraft,
    count(DISTINCT name) AS group_callsigns
  FROM members JOIN uses USING (icao24) GROUP BY group_icao24
) USING (group_icao24)
