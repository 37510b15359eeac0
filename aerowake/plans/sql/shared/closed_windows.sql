-- The clean messages in windows that the newest message has closed.
-- with: clean_messages
SELECT * FROM clean_messages
WHERE window_epoch + 120 <= (SELECT max(position_time) - 60 FROM clean_messages)
