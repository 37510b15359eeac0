-- with: clean_messages, closed_windows, model_scores
SELECT 'cleaned_flights' AS output_name, count(*) AS output_rows, count(*) AS flight_records,
  NULL::BIGINT AS flagged_records
FROM clean_messages
UNION ALL
SELECT 'country_aggregations', count(DISTINCT [origin_country]), count(*), NULL FROM clean_messages
UNION ALL
SELECT 'windowed_stats', count(DISTINCT window_epoch), count(*), NULL FROM closed_windows
UNION ALL
SELECT 'anomaly_detection', count(*), count(*), count(*) FILTER (is_anomaly OR rule_based_anomaly)
FROM clean_messages JOIN model_scores USING (message_id) WHERE recency = 1
