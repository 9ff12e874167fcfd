-- Unsliced accuracy and row count by daily window and model (and pooled), oldest first.
WITH t AS (WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start,
       window_start + to_seconds(86400) AS window_end,
       '1 day' AS granularity,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       ':table' AS column_name,
       count(*)::BIGINT AS count
FROM base
GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))), a AS (WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
)
SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value,
       count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL)::BIGINT AS labelled,
       (count(*) FILTER (WHERE predicted_caught = actual_caught))::DOUBLE
         / nullif(count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL), 0) AS accuracy_score
FROM base
GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue)))
SELECT t.window_start, t.window_end, t.model_version, t.all_models, a.accuracy_score, t.count
FROM t JOIN a ON a.window_start = t.window_start AND a.model_version IS NOT DISTINCT FROM t.model_version
             AND a.all_models = t.all_models AND a.slice_key IS NOT DISTINCT FROM t.slice_key
             AND a.slice_value IS NOT DISTINCT FROM t.slice_value
WHERE t.slice_key IS NULL
ORDER BY t.window_start, t.model_version NULLS LAST
