-- Pooled daily accuracy against mean +/- 3 sd of the up to 7 preceding windows (at least 3).
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), s AS (
  SELECT window_start, count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
           / count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) AS a
  FROM base GROUP BY 1
  HAVING count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) > 0
), b AS (
  SELECT window_start, a,
         count(a) OVER w AS n, avg(a) OVER w AS m, stddev_samp(a) OVER w AS sd
  FROM s WINDOW w AS (ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT window_start, a AS accuracy,
       CASE WHEN n >= 3 THEN m END AS band_mean, CASE WHEN n >= 3 THEN sd END AS band_sd,
       CASE WHEN n >= 3 THEN m - 3 * sd END AS lower, CASE WHEN n >= 3 THEN m + 3 * sd END AS upper,
       CASE WHEN n >= 3 THEN a < m - 3 * sd OR a > m + 3 * sd END AS anomaly
FROM b
