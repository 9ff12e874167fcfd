-- Drift of play features from later corrections beside drift from new plays, per daily window.
WITH features AS (
  SELECT unnest(['launch_speed', 'launch_angle', 'hang_time', 'hit_distance']) AS column_name, unnest([1, 2, 3, 4]) AS i
), first AS (
  SELECT play_id, to_timestamp((epoch_us(event_timestamp) // 86400000000) * 86400) AS window_start,
         [launch_speed, launch_angle, hang_time, hit_distance] AS original
  FROM play_inference QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY ingested_at) = 1
), latest AS (
  SELECT play_id, [launch_speed, launch_angle, hang_time, hit_distance] AS current
  FROM feature_revisions QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY feature_version DESC, revision_id DESC) = 1
), plays AS (
  SELECT window_start, column_name, l.play_id IS NOT NULL AS revised,
         CASE WHEN isfinite(original[i]) THEN original[i] END AS original,
         CASE WHEN l.play_id IS NULL THEN CASE WHEN isfinite(original[i]) THEN original[i] END WHEN isfinite(current[i]) THEN current[i] END AS current
  FROM first f LEFT JOIN latest l USING (play_id), features WHERE window_start IS NOT NULL
), logged AS (
  SELECT column_name, [launch_speed, launch_angle, hang_time, hit_distance][i] AS value FROM play_inference, features
), ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS r, count(*) OVER (PARTITION BY column_name) AS n
  FROM logged WHERE isfinite(value)
), edges AS (
  SELECT column_name, list(DISTINCT value) AS edges
  FROM ranked, range(1, 10) k(k) WHERE 10 * r >= k * n AND 10 * (r - 1) < k * n GROUP BY column_name
), binned AS (
  SELECT p.*, len(list_filter(edges, lambda e: e < original)) AS b_original, len(list_filter(edges, lambda e: e < current)) AS b_current
  FROM plays p LEFT JOIN edges USING (column_name)
), hist AS (
  SELECT window_start, column_name, 'original' AS side, b_original AS bin, count(*) AS n FROM binned WHERE original IS NOT NULL GROUP BY ALL
  UNION ALL SELECT window_start, column_name, 'current', b_current, count(*) FROM binned WHERE current IS NOT NULL GROUP BY ALL
  UNION ALL SELECT window_start + to_seconds(86400), column_name, 'previous', b_original, count(*) FROM binned WHERE original IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT window_start, column_name, bin, coalesce(sum(n) FILTER (WHERE side = 'original'), 0) AS o,
         coalesce(sum(n) FILTER (WHERE side = 'current'), 0) AS c, coalesce(sum(n) FILTER (WHERE side = 'previous'), 0) AS p
  FROM hist GROUP BY ALL
), parts AS (
  SELECT window_start, column_name, o / nullif(sum(o) OVER w, 0) AS o, c / nullif(sum(c) OVER w, 0) AS c, p / nullif(sum(p) OVER w, 0) AS p
  FROM shares WINDOW w AS (PARTITION BY window_start, column_name)
), distances AS (
  SELECT window_start, column_name,
         sqrt(greatest(0, sum(CASE WHEN c IS NULL OR o IS NULL THEN NULL ELSE CASE WHEN c > 0 THEN c / 2 * log2(2 * c / (c + o)) ELSE 0 END
                                   + CASE WHEN o > 0 THEN o / 2 * log2(2 * o / (c + o)) ELSE 0 END END))) AS revision,
         CASE WHEN count(p) > 0 AND count(o) > 0 THEN sqrt(greatest(0, sum(CASE WHEN p > 0 THEN p / 2 * log2(2 * p / (p + o)) ELSE 0 END
                                   + CASE WHEN o > 0 THEN o / 2 * log2(2 * o / (p + o)) ELSE 0 END))) END AS new_play
  FROM parts GROUP BY ALL
)
SELECT window_start, column_name, count(*) AS plays, count_if(revised)::BIGINT AS revised_plays, any_value(revision) AS revision_js_distance,
       any_value(new_play) AS new_play_js_distance, avg(current) - avg(original) AS revision_avg_change
FROM plays LEFT JOIN distances USING (window_start, column_name) GROUP BY ALL
