SELECT topic_partition, lag(log_offset) OVER in_order + 1 AS first_missing,
  log_offset - 1 AS last_missing,
  log_offset - lag(log_offset) OVER in_order - 1 AS lost_messages,
  make_timestamp(epoch_us(lag(appended_at) OVER in_order)) AS before_at,
  make_timestamp(epoch_us(appended_at)) AS after_at
FROM flight_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY log_offset, message_id)
QUALIFY lost_messages > 0
