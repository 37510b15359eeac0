-- One row per API call, with the state vectors of a good response.
SELECT snapshot_id, run_id, fetched_at, coalesce(http_status < 400, false) AS succeeded,
  CASE WHEN json_type(try_cast(response_body AS JSON)) = 'OBJECT' THEN response_body END AS body,
  CASE WHEN succeeded AND json_type(body, '$.states') = 'ARRAY'
    THEN json_extract(body, '$.states[*]') END AS states
FROM (SELECT DISTINCT * FROM api_snapshots)
