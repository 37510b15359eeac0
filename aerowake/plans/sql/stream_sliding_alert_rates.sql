-- with: clean_messages
SELECT make_timestamp(opens * 1000000) AS window_start, origin_country, count(*) AS records,
  count(*) FILTER (rule_based_anomaly) AS rule_flagged, rule_flagged / records AS alert_rate
FROM (SELECT *, window_epoch - unnest(range(0, 600, 120)) AS opens FROM clean_messages)
WHERE opens + 600 <= (SELECT max(position_time) - 60 FROM clean_messages)
GROUP BY opens, origin_country
