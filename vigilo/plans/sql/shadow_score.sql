-- Reference logistic score of hang time and fielder distance, its prediction and agreement.
WITH s AS (
  SELECT play_id, ingested_at, predicted_caught,
         CASE WHEN isfinite(hang_time) AND isfinite(fielder_start_distance) THEN
           round(1 / (1 + exp(-(0.5 + 1.4 * (hang_time - 2.8) - 0.09 * (fielder_start_distance - 26)))), 4) END AS shadow_score
  FROM play_inference
)
SELECT play_id, ingested_at, shadow_score, (shadow_score >= 0.5)::INTEGER AS shadow_prediction,
       CASE WHEN shadow_score IS NOT NULL AND predicted_caught IS NOT NULL
            THEN (shadow_score >= 0.5)::INTEGER = predicted_caught END AS agrees
FROM s
