-- Baseline profile per slice: ':table' rows, then counts, null shares, moments and percentiles per column.
WITH g AS (
  SELECT CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, count(*) AS rows, [{'column_name': 'play_id', 'count': count(play_id)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'game_id', 'count': count(game_id)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'event_timestamp', 'count': count(event_timestamp)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'ingested_at', 'count': count(ingested_at)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'model_version', 'count': count(model_version)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'venue', 'count': count(venue)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'launch_speed', 'count': count(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END), 'min': min(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE, 'max': max(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(launch_speed) THEN launch_speed END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'launch_angle', 'count': count(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_angle) THEN launch_angle END), 'min': min(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE, 'max': max(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(launch_angle) THEN launch_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hang_time', 'count': count(CASE WHEN isfinite(hang_time) THEN hang_time END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hang_time) THEN hang_time END), 'min': min(CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE, 'max': max(CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(hang_time) THEN hang_time END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'spray_angle', 'count': count(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(spray_angle) THEN spray_angle END), 'min': min(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE, 'max': max(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(spray_angle) THEN spray_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hit_distance', 'count': count(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hit_distance) THEN hit_distance END), 'min': min(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE, 'max': max(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(hit_distance) THEN hit_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'fielder_position', 'count': count(fielder_position)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'fielder_start_distance', 'count': count(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END), 'min': min(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE, 'max': max(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'caught_probability', 'count': count(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::BIGINT, 'avg': avg(CASE WHEN isfinite(caught_probability) THEN caught_probability END), 'min': min(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE, 'max': max(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE, 'q': quantile_cont(CASE WHEN isfinite(caught_probability) THEN caught_probability END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'predicted_caught', 'count': count(predicted_caught)::BIGINT, 'avg': avg(predicted_caught), 'min': min(predicted_caught)::DOUBLE, 'max': max(predicted_caught)::DOUBLE, 'q': quantile_cont(predicted_caught, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'actual_caught', 'count': count(actual_caught)::BIGINT, 'avg': avg(actual_caught), 'min': min(actual_caught)::DOUBLE, 'max': max(actual_caught)::DOUBLE, 'q': quantile_cont(actual_caught, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'score_warning', 'count': count(score_warning)::BIGINT, 'avg': NULL::DOUBLE, 'min': NULL::DOUBLE, 'max': NULL::DOUBLE, 'q': NULL::DOUBLE[]}] AS l FROM play_baseline GROUP BY GROUPING SETS ((), (fielder_position), (venue))
), u AS (SELECT slice_key, slice_value, rows, unnest(l, recursive := true) FROM g)
SELECT NULL::TIMESTAMPTZ AS window_start, 'BASELINE' AS log_type, slice_key, slice_value, ':table' AS column_name,
       rows::BIGINT AS count, NULL::DOUBLE AS percent_null, NULL::DOUBLE AS avg, NULL::DOUBLE AS min, NULL::DOUBLE AS max,
       NULL::DOUBLE AS p05, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS p95
FROM g
UNION ALL
SELECT NULL, 'BASELINE', slice_key, slice_value, column_name, count, 100.0 * (rows - count) / rows, avg, min, max,
       q[1], q[2], q[3], q[4], q[5]
FROM u
