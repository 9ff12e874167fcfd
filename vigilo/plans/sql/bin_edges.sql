-- Decile edges: edge k is the smallest valid value whose cumulative share reaches k/10; equal edges once.
WITH vals_play_baseline AS (
  SELECT 'launch_speed' AS column_name, (CASE WHEN isfinite(launch_speed) THEN launch_speed END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(launch_speed) THEN launch_speed END) IS NOT NULL
  UNION ALL SELECT 'launch_angle' AS column_name, (CASE WHEN isfinite(launch_angle) THEN launch_angle END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(launch_angle) THEN launch_angle END) IS NOT NULL
  UNION ALL SELECT 'hang_time' AS column_name, (CASE WHEN isfinite(hang_time) THEN hang_time END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(hang_time) THEN hang_time END) IS NOT NULL
  UNION ALL SELECT 'spray_angle' AS column_name, (CASE WHEN isfinite(spray_angle) THEN spray_angle END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(spray_angle) THEN spray_angle END) IS NOT NULL
  UNION ALL SELECT 'hit_distance' AS column_name, (CASE WHEN isfinite(hit_distance) THEN hit_distance END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(hit_distance) THEN hit_distance END) IS NOT NULL
  UNION ALL SELECT 'fielder_start_distance' AS column_name, (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(fielder_start_distance) THEN fielder_start_distance END) IS NOT NULL
  UNION ALL SELECT 'caught_probability' AS column_name, (CASE WHEN isfinite(caught_probability) THEN caught_probability END)::DOUBLE AS value FROM play_baseline WHERE (CASE WHEN isfinite(caught_probability) THEN caught_probability END) IS NOT NULL
), counts_play_baseline AS (
  SELECT column_name, value, count(*) AS n FROM vals_play_baseline GROUP BY ALL
), cum_play_baseline AS (
  SELECT column_name, value, n,
         sum(n) OVER (PARTITION BY column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY column_name) AS tot
  FROM counts_play_baseline
), hits_play_baseline AS (
  SELECT DISTINCT c.column_name, c.value AS edge
  FROM cum_play_baseline c, range(1, 10) k(k)
  WHERE 10 * c.cum >= k.k * c.tot AND 10 * (c.cum - c.n) < k.k * c.tot
), edges_play_baseline AS (
  SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY edge)::INTEGER AS edge_index, edge FROM hits_play_baseline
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
)
SELECT 'BASELINE' AS source, column_name, edge_index, edge FROM edges_play_baseline
UNION ALL
SELECT 'INPUT', column_name, edge_index, edge FROM edges_play_inference
