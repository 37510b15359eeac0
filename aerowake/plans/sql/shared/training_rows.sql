-- Each aircraft's latest record that is fit for training.
-- with: trainable_states
SELECT * FROM trainable_states
QUALIFY row_number() OVER (
  PARTITION BY icao24 ORDER BY position_time DESC NULLS LAST, state_id DESC) = 1
