-- Daily groups paired with the baseline slice of the same slice key and value (baseline pooled over models).
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), groups AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, count(*)::BIGINT AS rows FROM base GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))
), bgroups AS (
  SELECT CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, count(*)::BIGINT AS rows FROM play_baseline GROUP BY GROUPING SETS ((), (fielder_position), (venue))
)
SELECT g.window_start, g.model_version, g.all_models, g.slice_key, g.slice_value, g.rows AS n_current, b.rows AS n_baseline
FROM groups g JOIN bgroups b ON g.slice_key IS NOT DISTINCT FROM b.slice_key AND g.slice_value IS NOT DISTINCT FROM b.slice_value
