-- The message log's clean records, with the hour in which each was delivered.
-- with: clean_texts
SELECT clean_texts.*, floor(epoch(appended_at) / 3600)::BIGINT AS delivery
FROM clean_texts JOIN flight_messages USING (message_id)
