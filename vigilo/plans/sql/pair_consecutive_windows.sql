-- Daily groups paired with the same model and slice in the window just before.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), g AS (
  SELECT window_start,
         CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
         grouping(model_version) = 1 AS all_models,
         CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
              WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
         CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
              WHEN grouping(venue) = 0 THEN venue END AS slice_value,
         count(*)::BIGINT AS rows
  FROM base
  GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                          (window_start, model_version, fielder_position), (window_start, fielder_position),
                          (window_start, model_version, venue), (window_start, venue))
)
SELECT c.window_start, p.window_start AS previous_window_start, c.model_version, c.all_models,
       c.slice_key, c.slice_value, c.rows AS n_current, p.rows AS n_previous
FROM g c JOIN g p
  ON p.window_start + to_seconds(86400) = c.window_start
 AND c.model_version IS NOT DISTINCT FROM p.model_version AND c.all_models = p.all_models
 AND c.slice_key IS NOT DISTINCT FROM p.slice_key AND c.slice_value IS NOT DISTINCT FROM p.slice_value
