-- with: scored_states
SELECT state_id, make_timestamp(epoch_us(received_at)) AS received_at, icao24, callsign,
  anomaly_score, is_anomaly, rule_based_anomaly, expired
FROM (
  SELECT *, coalesce((floor(epoch(received_at) / 3600) + 7) * 3600 <= max(epoch(received_at)) OVER (),
    false) AS expired
  FROM scored_states
)
WHERE either_flag OR NOT expired
