-- Row count of every daily group: window x (model as written | pooled) x (no slice | fielder_position | venue).
WITH base AS (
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
                        (window_start, model_version, venue), (window_start, venue))
