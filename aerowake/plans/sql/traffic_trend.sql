-- with: clean_states
SELECT make_timestamp(window_epoch * 1000000) AS window_start,
  window_start + INTERVAL 2 MINUTE AS window_end,
  count(*) AS flight_count,
  coalesce(round(try_cast(avg(vertical_rate)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
    avg(vertical_rate)) AS avg_vertical_rate
FROM (SELECT window_epoch, if(isnan(vertical_rate), NULL, vertical_rate) AS vertical_rate
  FROM clean_states)
WHERE window_epoch IS NOT NULL
GROUP BY window_epoch
