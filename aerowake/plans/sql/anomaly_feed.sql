-- with: scored_states
SELECT feed,
  row_number() OVER (PARTITION BY feed ORDER BY received_at DESC, state_id DESC)::INTEGER AS place,
  state_id, callsign, origin_country, baro_altitude,
  if(NOT isnan(velocity), velocity, 0) AS velocity,
  if(NOT isnan(vertical_rate), vertical_rate, 0) AS vertical_rate,
  is_anomaly, rule_based_anomaly, make_timestamp(epoch_us(received_at)) AS received_at,
  CASE WHEN rule_based_anomaly THEN 'red' WHEN is_anomaly THEN 'orange' ELSE 'none' END AS severity
FROM (SELECT *, unnest(['all', 'flagged']) AS feed FROM scored_states)
WHERE feed = 'all' OR either_flag
QUALIFY place <= 20
