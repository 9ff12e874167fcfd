-- Daily profile without model groups, sliced by the boolean fielder_position = 'CF'.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), b2 AS (SELECT *, (fielder_position = 'CF')::VARCHAR AS cf FROM base), g AS (
  SELECT window_start,
         CASE WHEN grouping(cf) = 0 THEN 'fielder_position = ''CF''' END AS slice_key,
         CASE WHEN grouping(cf) = 0 THEN cf END AS slice_value,
         count(*) AS rows, [{'column_name': 'launch_speed', 'count': count(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END)},
         {'column_name': 'launch_angle', 'count': count(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_angle) THEN launch_angle END)},
         {'column_name': 'hang_time', 'count': count(CASE WHEN isfinite(hang_time) THEN hang_time END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hang_time) THEN hang_time END)},
         {'column_name': 'spray_angle', 'count': count(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(spray_angle) THEN spray_angle END)},
         {'column_name': 'hit_distance', 'count': count(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hit_distance) THEN hit_distance END)},
         {'column_name': 'fielder_start_distance', 'count': count(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)},
         {'column_name': 'caught_probability', 'count': count(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::BIGINT, 'avg': avg(CASE WHEN isfinite(caught_probability) THEN caught_probability END)},
         {'column_name': 'predicted_caught', 'count': count(predicted_caught)::BIGINT, 'avg': avg(predicted_caught)},
         {'column_name': 'actual_caught', 'count': count(actual_caught)::BIGINT, 'avg': avg(actual_caught)}] AS l
  FROM b2 GROUP BY GROUPING SETS ((window_start), (window_start, cf))
), u AS (SELECT window_start, slice_key, slice_value, rows, unnest(l, recursive := true) FROM g)
SELECT window_start, slice_key, slice_value, ':table' AS column_name, rows::BIGINT AS count,
       NULL::DOUBLE AS percent_null, NULL::DOUBLE AS avg FROM g
UNION ALL
SELECT window_start, slice_key, slice_value, column_name, count, 100.0 * (rows - count) / rows, avg FROM u
