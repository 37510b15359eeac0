-- with: decoded_texts
SELECT message_id, topic_partition, log_offset,
  CASE WHEN NOT parsed THEN 'unparsable'
    WHEN icao24 IS NULL THEN 'no_address'
    WHEN coalesce(isnan(latitude + longitude), true) THEN 'no_position'
    WHEN coalesce(isnan(baro_altitude), true) THEN 'no_altitude'
    WHEN baro_altitude <= 0 AND coalesce(velocity < 0, true) THEN 'implausible' END AS reason
FROM flight_messages JOIN decoded_texts USING (message_id)
WHERE reason IS NOT NULL
