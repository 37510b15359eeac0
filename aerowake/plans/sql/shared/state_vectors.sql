-- Every state vector of a good response as a typed record.
-- with: polls
SELECT snapshot_id, state_no,
  CASE WHEN json_type(doc, '$[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$[0]') END AS icao24,
  CASE WHEN json_type(doc, '$[1]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$[1]') END AS callsign,
  CASE WHEN json_type(doc, '$[2]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    THEN (doc ->> '$[2]') END AS origin_country,
  CASE WHEN json_type(doc, '$[5]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[5]') = 'NaN'
    THEN try_cast((doc ->> '$[5]') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(doc, '$[6]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[6]') = 'NaN'
    THEN try_cast((doc ->> '$[6]') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(doc, '$[7]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[7]') = 'NaN'
    THEN try_cast((doc ->> '$[7]') AS DOUBLE) END AS baro_altitude,
  CASE WHEN json_type(doc, '$[9]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[9]') = 'NaN'
    THEN try_cast((doc ->> '$[9]') AS DOUBLE) END AS velocity,
  CASE WHEN json_type(doc, '$[11]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[11]') = 'NaN'
    THEN try_cast((doc ->> '$[11]') AS DOUBLE) END AS vertical_rate,
  CASE WHEN json_type(doc, '$[10]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    OR (doc ->> '$[10]') = 'NaN'
    THEN try_cast((doc ->> '$[10]') AS DOUBLE) END AS heading,
  CASE WHEN json_type(doc, '$[8]') = 'BOOLEAN'
    THEN try_cast((doc ->> '$[8]') AS BOOLEAN) END AS on_ground,
  CASE WHEN json_type(doc, '$[3]') IN ('BIGINT', 'UBIGINT')
    THEN try_cast((doc ->> '$[3]') AS BIGINT) END AS position_time
FROM (
  SELECT snapshot_id, (generate_subscripts(states, 1) - 1)::INTEGER AS state_no,
    unnest(states) AS doc
  FROM polls
)
