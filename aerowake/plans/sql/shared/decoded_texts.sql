-- Every message, and every line of a landing file that isn't blank, as a typed record.
WITH texts AS (
  SELECT message_id, NULL AS file_id, NULL AS line_no, try(decode(payload)) AS text
  FROM flight_messages
  UNION ALL
  SELECT NULL, file_id, line_no::INTEGER, line
  FROM (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, string_split(file_text, chr(10)) AS lines FROM landing_files)
  )
  WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
), objects AS (
  SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text END AS doc FROM texts
)
SELECT message_id, file_id, line_no, doc IS NOT NULL AS parsed,
  CASE WHEN json_type(doc, '$.icao24') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$.icao24') END AS icao24,
  CASE WHEN json_type(doc, '$.callsign') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$.callsign') END AS callsign,
  CASE WHEN json_type(doc, '$.origin_country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$.origin_country') END AS origin_country,
  CASE WHEN json_type(doc, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.longitude') = 'NaN'
    THEN try_cast((doc ->> '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(doc, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.latitude') = 'NaN'
    THEN try_cast((doc ->> '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(doc, '$.baro_altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.baro_altitude') = 'NaN'
    THEN try_cast((doc ->> '$.baro_altitude') AS DOUBLE) END AS baro_altitude,
  CASE WHEN json_type(doc, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.velocity') = 'NaN'
    THEN try_cast((doc ->> '$.velocity') AS DOUBLE) END AS velocity,
  CASE WHEN json_type(doc, '$.vertical_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.vertical_rate') = 'NaN'
    THEN try_cast((doc ->> '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
  CASE WHEN json_type(doc, '$.heading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$.heading') = 'NaN'
    THEN try_cast((doc ->> '$.heading') AS DOUBLE) END AS heading,
  CASE WHEN json_type(doc, '$.on_ground') = 'BOOLEAN'
    THEN try_cast((doc ->> '$.on_ground') AS BOOLEAN) END AS on_ground,
  CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    THEN try_cast((doc ->> '$.timestamp') AS BIGINT) END AS position_time
FROM objects
