-- Accuracy gap between two models, split into changed traffic and changed accuracy per slice.
WITH scored AS (
  SELECT * FROM play_inference
  WHERE predicted_caught IS NOT NULL AND actual_caught IS NOT NULL AND model_version IN ('fly_v1', 'fly_v2')
), totals AS (
  SELECT avg((predicted_caught = actual_caught)::INT) FILTER (WHERE model_version = 'fly_v1') AS old,
         avg((predicted_caught = actual_caught)::INT) FILTER (WHERE model_version = 'fly_v2') AS new,
         count(*) FILTER (WHERE model_version = 'fly_v1') AS n_old, count(*) FILTER (WHERE model_version = 'fly_v2') AS n_new
  FROM scored
), sliced AS (
  SELECT 'venue' AS slice_key, venue AS slice_value, * FROM scored
  UNION ALL SELECT 'fielder_position', fielder_position, * FROM scored
), per_slice AS (
  SELECT slice_key, slice_value,
         count(*) FILTER (WHERE model_version = 'fly_v1') / any_value(n_old)::DOUBLE AS share_old,
         count(*) FILTER (WHERE model_version = 'fly_v2') / any_value(n_new)::DOUBLE AS share_new,
         avg((predicted_caught = actual_caught)::INT) FILTER (WHERE model_version = 'fly_v1') AS accuracy_old,
         avg((predicted_caught = actual_caught)::INT) FILTER (WHERE model_version = 'fly_v2') AS accuracy_new,
         any_value(old + new) / 2 AS middle
  FROM sliced, totals WHERE n_old > 0 AND n_new > 0 GROUP BY ALL
)
SELECT slice_key, slice_value, share_old, share_new, accuracy_old, accuracy_new,
       (share_new - share_old) * ((coalesce(accuracy_old, accuracy_new) + coalesce(accuracy_new, accuracy_old)) / 2 - middle) AS mix_effect,
       coalesce(accuracy_new - accuracy_old, 0) * (share_old + share_new) / 2 AS model_effect
FROM per_slice
