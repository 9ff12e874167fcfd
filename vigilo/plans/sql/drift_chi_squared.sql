-- Consecutive-window Pearson chi-squared homogeneity test per discrete column and daily group.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), vals_play_inference AS (
  SELECT 'launch_speed' AS column_name, (CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(launch_speed) THEN launch_speed END) IS NOT NULL
  UNION ALL SELECT 'launch_angle' AS column_name, (CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(launch_angle) THEN launch_angle END) IS NOT NULL
  UNION ALL SELECT 'hang_time' AS column_name, (CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(hang_time) THEN hang_time END) IS NOT NULL
  UNION ALL SELECT 'spray_angle' AS column_name, (CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(spray_angle) THEN spray_angle END) IS NOT NULL
  UNION ALL SELECT 'hit_distance' AS column_name, (CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(hit_distance) THEN hit_distance END) IS NOT NULL
  UNION ALL SELECT 'fielder_start_distance' AS column_name, (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END) IS NOT NULL
  UNION ALL SELECT 'caught_probability' AS column_name, (CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE AS value FROM play_inference WHERE (CASE WHEN isfinite(caught_probability) THEN caught_probability END) IS NOT NULL
), counts_play_inference AS (
  SELECT column_name, value, count(*) AS n FROM vals_play_inference GROUP BY ALL
), cum_play_inference AS (
  SELECT column_name, value, n,
         sum(n) OVER (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY column_name) AS tot
  FROM counts_play_inference
), hits_play_inference AS (
  SELECT DISTINCT c.column_name, c.value AS edge
  FROM cum_play_inference c, range(1, 10) k(k)
  WHERE 10 * c.cum >= k.k * c.tot AND 10 * (c.cum - c.n) < k.k * c.tot
), edges_play_inference AS (
  SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY edge)::INTEGER AS edge_index, edge FROM hits_play_inference
), dvals_play_inference AS (
  SELECT 'venue' AS column_name, venue::VARCHAR AS value, NULL::DOUBLE AS num FROM play_inference WHERE venue IS NOT NULL
  UNION ALL SELECT 'fielder_position' AS column_name, fielder_position::VARCHAR AS value, NULL::DOUBLE AS num FROM play_inference WHERE fielder_position IS NOT NULL
  UNION ALL SELECT 'score_warning' AS column_name, score_warning::VARCHAR AS value, NULL::DOUBLE AS num FROM play_inference WHERE score_warning IS NOT NULL
  UNION ALL SELECT 'predicted_caught' AS column_name, predicted_caught::VARCHAR AS value, predicted_caught::DOUBLE AS num FROM play_inference WHERE predicted_caught IS NOT NULL
  UNION ALL SELECT 'actual_caught' AS column_name, actual_caught::VARCHAR AS value, actual_caught::DOUBLE AS num FROM play_inference WHERE actual_caught IS NOT NULL
), kept_play_inference AS (
  SELECT column_name, value FROM (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(num) ASC NULLS LAST, value) AS r
    FROM dvals_play_inference GROUP BY column_name, value) WHERE r <= 100
), rowbins AS (
  SELECT window_start, model_version, fielder_position, venue, 'launch_speed' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'launch_speed' AND e.edge < (CASE WHEN isfinite(launch_speed) THEN launch_speed END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(launch_speed) THEN launch_speed END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'launch_angle' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'launch_angle' AND e.edge < (CASE WHEN isfinite(launch_angle) THEN launch_angle END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(launch_angle) THEN launch_angle END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'hang_time' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'hang_time' AND e.edge < (CASE WHEN isfinite(hang_time) THEN hang_time END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(hang_time) THEN hang_time END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'spray_angle' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'spray_angle' AND e.edge < (CASE WHEN isfinite(spray_angle) THEN spray_angle END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(spray_angle) THEN spray_angle END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'hit_distance' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'hit_distance' AND e.edge < (CASE WHEN isfinite(hit_distance) THEN hit_distance END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(hit_distance) THEN hit_distance END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'fielder_start_distance' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'fielder_start_distance' AND e.edge < (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'caught_probability' AS column_name,
         (SELECT count(*) FROM edges_play_inference e WHERE e.column_name = 'caught_probability' AND e.edge < (CASE WHEN isfinite(caught_probability) THEN caught_probability END))::VARCHAR AS bin
  FROM base WHERE (CASE WHEN isfinite(caught_probability) THEN caught_probability END) IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'venue' AS column_name,
         coalesce((SELECT k.value FROM kept_play_inference k WHERE k.column_name = 'venue' AND k.value = venue::VARCHAR), '__other__') AS bin
  FROM base WHERE venue IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'fielder_position' AS column_name,
         coalesce((SELECT k.value FROM kept_play_inference k WHERE k.column_name = 'fielder_position' AND k.value = fielder_position::VARCHAR), '__other__') AS bin
  FROM base WHERE fielder_position IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'score_warning' AS column_name,
         coalesce((SELECT k.value FROM kept_play_inference k WHERE k.column_name = 'score_warning' AND k.value = score_warning::VARCHAR), '__other__') AS bin
  FROM base WHERE score_warning IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'predicted_caught' AS column_name,
         coalesce((SELECT k.value FROM kept_play_inference k WHERE k.column_name = 'predicted_caught' AND k.value = predicted_caught::VARCHAR), '__other__') AS bin
  FROM base WHERE predicted_caught IS NOT NULL
  UNION ALL SELECT window_start, model_version, fielder_position, venue, 'actual_caught' AS column_name,
         coalesce((SELECT k.value FROM kept_play_inference k WHERE k.column_name = 'actual_caught' AND k.value = actual_caught::VARCHAR), '__other__') AS bin
  FROM base WHERE actual_caught IS NOT NULL
), dist AS (
  SELECT window_start,
       CASE WHEN grouping(model_version) = 0 THEN model_version END AS model_version,
       grouping(model_version) = 1 AS all_models,
       CASE WHEN grouping(fielder_position) = 0 THEN 'fielder_position'
            WHEN grouping(venue) = 0 THEN 'venue' END AS slice_key,
       CASE WHEN grouping(fielder_position) = 0 THEN fielder_position
            WHEN grouping(venue) = 0 THEN venue END AS slice_value, column_name, bin, count(*)::BIGINT AS n
  FROM rowbins
  GROUP BY GROUPING SETS ((window_start, model_version, column_name, bin), (window_start, column_name, bin),
                        (window_start, model_version, fielder_position, column_name, bin), (window_start, fielder_position, column_name, bin),
                        (window_start, model_version, venue, column_name, bin), (window_start, venue, column_name, bin))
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
), pairs AS (
  SELECT c.window_start, c.model_version, c.all_models, c.slice_key, c.slice_value
  FROM groups c JOIN groups p
    ON p.window_start + to_seconds(86400) = c.window_start
   AND c.model_version IS NOT DISTINCT FROM p.model_version AND c.all_models = p.all_models
   AND c.slice_key IS NOT DISTINCT FROM p.slice_key AND c.slice_value IS NOT DISTINCT FROM p.slice_value
),
paired AS (
  SELECT p.window_start, p.model_version, p.all_models, p.slice_key, p.slice_value, d.column_name, d.bin,
         sum(CASE WHEN d.window_start = p.window_start THEN d.n ELSE 0 END) AS cur,
         sum(CASE WHEN d.window_start + to_seconds(86400) = p.window_start THEN d.n ELSE 0 END) AS cmp
  FROM pairs p JOIN dist d
    ON (d.window_start = p.window_start OR d.window_start + to_seconds(86400) = p.window_start) AND d.model_version IS NOT DISTINCT FROM p.model_version AND d.all_models IS NOT DISTINCT FROM p.all_models AND d.slice_key IS NOT DISTINCT FROM p.slice_key AND d.slice_value IS NOT DISTINCT FROM p.slice_value
  WHERE d.column_name IN ('venue', 'fielder_position', 'score_warning', 'predicted_caught', 'actual_caught')
  GROUP BY ALL
), tot AS (
  SELECT *, sum(cur) OVER w AS tc, sum(cmp) OVER w AS tp, count(*) OVER w AS k
  FROM paired WINDOW w AS (PARTITION BY window_start, model_version, all_models, slice_key, slice_value, column_name)
), terms AS (
  SELECT *, cur::DOUBLE / tc AS p, cmp::DOUBLE / tp AS q FROM tot WHERE tc > 0 AND tp > 0
), agg AS (
  SELECT window_start, model_version, all_models, slice_key, slice_value, column_name,
         sqrt(greatest(0.0, sum(CASE WHEN p > 0 THEN 0.5 * p * log2(p / ((p + q) / 2)) ELSE 0 END
                              + CASE WHEN q > 0 THEN 0.5 * q * log2(q / ((p + q) / 2)) ELSE 0 END))) AS js_distance,
         CASE WHEN max(k) > 1 THEN sum(power(cur - tc * (cur + cmp) / (tc + tp), 2) / (tc * (cur + cmp) / (tc + tp))
                                 + power(cmp - tp * (cur + cmp) / (tc + tp), 2) / (tp * (cur + cmp) / (tc + tp)))
              ELSE 0.0 END AS statistic,
         (max(k) - 1)::INTEGER AS dof
  FROM terms GROUP BY ALL
), rows AS (
  SELECT p.*, c.column_name FROM pairs p, (SELECT unnest(['venue', 'fielder_position', 'score_warning', 'predicted_caught', 'actual_caught']) AS column_name) c
)
SELECT r.window_start, r.model_version, r.all_models, r.slice_key, r.slice_value, r.column_name, a.statistic, a.dof,
       CASE WHEN a.dof IS NULL THEN NULL WHEN a.dof <= 0 OR a.statistic <= 0 THEN 1.0
            ELSE greatest(0.0, 1.0 - (SELECT sum(exp((a.dof / 2.0 + t.n) * ln(a.statistic / 2.0) - a.statistic / 2.0
                                                      - lgamma(a.dof / 2.0 + t.n + 1)))
                                      FROM range(0, 4000) t(n))) END AS pvalue
FROM rows r LEFT JOIN agg a
  ON a.window_start = r.window_start AND a.model_version IS NOT DISTINCT FROM r.model_version AND a.all_models IS NOT DISTINCT FROM r.all_models AND a.slice_key IS NOT DISTINCT FROM r.slice_key AND a.slice_value IS NOT DISTINCT FROM r.slice_value AND a.column_name = r.column_name
