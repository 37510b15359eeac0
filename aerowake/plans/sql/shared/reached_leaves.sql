-- The leaf that each archived record and each clean message reaches in each stored tree. The
-- splits on the way to a leaf bound every scaled feature from below and from above.
-- with: clean_messages, complete_models
WITH RECURSIVE tree_nodes AS MATERIALIZED (
  SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
  FROM stored_trees
), bounds AS (
  SELECT tree_id, model_id, 0 AS node, 0 AS splits, -1 AS last_tested,
    repeat(['-inf'::DOUBLE], 6) AS low, repeat(['inf'::DOUBLE], 6) AS high
  FROM stored_trees
  UNION ALL
  SELECT tree_id, model_id, if(goes_left, left_child, right_child), splits + 1, feature_no,
    list_transform(low,
      lambda x, i: if(i = feature_no + 1 AND NOT goes_left, greatest(x, threshold), x)),
    list_transform(high, lambda x, i: if(i = feature_no + 1 AND goes_left, least(x, threshold), x))
  FROM bounds JOIN tree_nodes USING (tree_id, node), (VALUES (true), (false)) AS sides(goes_left)
  WHERE feature_no >= 0
), leaves AS MATERIALIZED (
  SELECT model_id, splits, last_tested, n_samples, low, high
  FROM bounds JOIN tree_nodes USING (tree_id, node) WHERE feature_no < 0
), scaled AS (
  SELECT state_id, message_id, model_id, recency,
    list_transform([baro_altitude, velocity, vertical_rate, heading, longitude, latitude],
      lambda x, i: (if(NOT isnan(x), x, 0) - feature_means[i]) / feature_scales[i]) AS z
  FROM (FROM flight_states UNION ALL BY NAME FROM clean_messages), complete_models
)
SELECT state_id, message_id, model_id, recency, splits, last_tested, n_samples
FROM scaled JOIN leaves USING (model_id)
WHERE z[1] > low[1] AND z[1] <= high[1] AND z[2] > low[2] AND z[2] <= high[2]
  AND z[3] > low[3] AND z[3] <= high[3] AND z[4] > low[4] AND z[4] <= high[4]
  AND z[5] > low[5] AND z[5] <= high[5] AND z[6] > low[6] AND z[6] <= high[6]
