-- Current minus previous window: mean, percent null and percentiles of every column per daily group.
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
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, count(*) AS rows,
         [{'column_name': 'play_id', 'n': count(play_id)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'game_id', 'n': count(game_id)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'event_timestamp', 'n': count(event_timestamp)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'ingested_at', 'n': count(ingested_at)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'model_version', 'n': count(model_version)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'venue', 'n': count(venue)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'launch_speed', 'n': count(CASE WHEN isfinite(launch_speed) THEN launch_speed END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_speed) THEN launch_speed END), 'q': quantile_cont(CASE WHEN isfinite(launch_speed) THEN launch_speed END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'launch_angle', 'n': count(CASE WHEN isfinite(launch_angle) THEN launch_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(launch_angle) THEN launch_angle END), 'q': quantile_cont(CASE WHEN isfinite(launch_angle) THEN launch_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hang_time', 'n': count(CASE WHEN isfinite(hang_time) THEN hang_time END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hang_time) THEN hang_time END), 'q': quantile_cont(CASE WHEN isfinite(hang_time) THEN hang_time END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'spray_angle', 'n': count(CASE WHEN isfinite(spray_angle) THEN spray_angle END)::BIGINT, 'avg': avg(CASE WHEN isfinite(spray_angle) THEN spray_angle END), 'q': quantile_cont(CASE WHEN isfinite(spray_angle) THEN spray_angle END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'hit_distance', 'n': count(CASE WHEN isfinite(hit_distance) THEN hit_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(hit_distance) THEN hit_distance END), 'q': quantile_cont(CASE WHEN isfinite(hit_distance) THEN hit_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'fielder_position', 'n': count(fielder_position)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]},
         {'column_name': 'fielder_start_distance', 'n': count(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::BIGINT, 'avg': avg(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END), 'q': quantile_cont(CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'caught_probability', 'n': count(CASE WHEN isfinite(caught_probability) THEN caught_probability END)::BIGINT, 'avg': avg(CASE WHEN isfinite(caught_probability) THEN caught_probability END), 'q': quantile_cont(CASE WHEN isfinite(caught_probability) THEN caught_probability END, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'predicted_caught', 'n': count(predicted_caught)::BIGINT, 'avg': avg(predicted_caught), 'q': quantile_cont(predicted_caught, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'actual_caught', 'n': count(actual_caught)::BIGINT, 'avg': avg(actual_caught), 'q': quantile_cont(actual_caught, [0.05, 0.25, 0.5, 0.75, 0.95])},
         {'column_name': 'score_warning', 'n': count(score_warning)::BIGINT, 'avg': NULL::DOUBLE, 'q': NULL::DOUBLE[]}] AS l
  FROM base GROUP BY GROUPING SETS ((window_start, model_version), (window_start),
                        (window_start, model_version, fielder_position), (window_start, fielder_position),
                        (window_start, model_version, venue), (window_start, venue))
), s AS (SELECT window_start, model_version, all_models, slice_key, slice_value, rows, unnest(l, recursive := true) FROM g)
SELECT c.window_start, c.model_version, c.all_models, c.slice_key, c.slice_value, c.column_name, c.n AS n_current, p.n AS n_compared,
       c.avg - p.avg AS avg_change,
       100.0 * (c.rows - c.n) / c.rows - 100.0 * (p.rows - p.n) / p.rows AS percent_null_change,
       c.q[1] - p.q[1] AS p05_change, c.q[2] - p.q[2] AS p25_change, c.q[3] - p.q[3] AS p50_change,
       c.q[4] - p.q[4] AS p75_change, c.q[5] - p.q[5] AS p95_change
FROM s c JOIN s p
  ON p.window_start + to_seconds(86400) = c.window_start AND c.model_version IS NOT DISTINCT FROM p.model_version AND c.all_models IS NOT DISTINCT FROM p.all_models AND c.slice_key IS NOT DISTINCT FROM p.slice_key AND c.slice_value IS NOT DISTINCT FROM p.slice_value AND c.column_name = p.column_name
