-- with: polls, state_vectors
WITH good AS (
  SELECT snapshot_id, list_distinct(list(icao24)) AS present,
    lag(list_distinct(list(icao24))) OVER (PARTITION BY run_id ORDER BY fetched_at, snapshot_id) AS past
  FROM polls JOIN state_vectors USING (snapshot_id)
  GROUP BY snapshot_id, run_id, fetched_at
)
SELECT snapshot_id, run_id,
  CASE WHEN NOT succeeded THEN 'failed' WHEN body IS NULL THEN 'unreadable'
    WHEN present IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
  len(present) AS aircraft,
  if(past IS NULL, NULL, len(present) - len(list_intersect(present, past))) AS appeared,
  len(past) - len(list_intersect(present, past)) AS vanished
FROM polls LEFT JOIN good USING (snapshot_id)
