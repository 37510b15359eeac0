-- with: clean_states
WITH arrivals AS (
  SELECT window_epoch, max(position_time) OVER (ORDER BY floor(epoch(received_at) / 10)::BIGINT
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM clean_states WHERE position_time IS NOT NULL
)
SELECT allowance_seconds, count(window_epoch) AS records,
  count(*) FILTER (window_epoch + 120 <= seen - allowance_seconds) AS dropped,
  count(DISTINCT window_epoch) FILTER (window_epoch + 120 <= seen - allowance_seconds) AS windows_hit
FROM (SELECT unnest([0, 30, 60, 120, 300, 900]) AS allowance_seconds) LEFT JOIN arrivals ON true
GROUP BY allowance_seconds
