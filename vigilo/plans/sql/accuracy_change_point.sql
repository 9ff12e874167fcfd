-- Best single split of the pooled daily accuracy series by least within-segment sum of squares.
WITH base AS (
  SELECT *, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start
  FROM play_inference WHERE event_timestamp IS NOT NULL
), s AS (
  SELECT window_start, count(*) FILTER (WHERE predicted_caught = actual_caught)::DOUBLE
           / count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) AS a
  FROM base GROUP BY 1
  HAVING count(*) FILTER (WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL) > 0
), o AS (SELECT window_start, a, row_number() OVER (ORDER BY window_start) AS i, count(*) OVER () AS n FROM s),
c AS (
  SELECT l.i, (SELECT window_start FROM o WHERE o.i = l.i + 1) AS change_window_start,
         (SELECT avg(a) FROM o WHERE o.i <= l.i) AS mean_before, (SELECT avg(a) FROM o WHERE o.i > l.i) AS mean_after,
         (SELECT sum(power(a - (SELECT avg(a) FROM o o2 WHERE o2.i <= l.i), 2)) FROM o WHERE o.i <= l.i)
         + (SELECT sum(power(a - (SELECT avg(a) FROM o o2 WHERE o2.i > l.i), 2)) FROM o WHERE o.i > l.i) AS cost
  FROM o l WHERE l.i < l.n
)
SELECT (SELECT change_window_start FROM c ORDER BY cost, i LIMIT 1) AS change_window_start,
       (SELECT mean_before FROM c ORDER BY cost, i LIMIT 1) AS mean_before,
       (SELECT mean_after FROM c ORDER BY cost, i LIMIT 1) AS mean_after,
       (SELECT cost FROM c ORDER BY cost, i LIMIT 1) AS cost
