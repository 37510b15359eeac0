-- with: clean_messages
SELECT message_id, callsign, position_time, latitude, longitude
FROM clean_messages AS point
WHERE callsign <> '' AND EXISTS (
  FROM clean_messages AS alert
  WHERE alert.rule_based_anomaly AND alert.callsign = point.callsign
    AND point.position_time - alert.position_time BETWEEN 0 AND 600
)
