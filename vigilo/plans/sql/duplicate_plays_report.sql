-- Plays logged more than once: rows, distinct full-row versions, first and last write, score change.
WITH versions AS (
  SELECT play_id, ingested_at, caught_probability, count(*) AS copies
  FROM play_inference
  GROUP BY play_id, game_id, event_timestamp, ingested_at, model_version, venue, launch_speed, launch_angle,
           hang_time, spray_angle, hit_distance, fielder_position, fielder_start_distance, caught_probability,
           predicted_caught, actual_caught, score_warning
)
SELECT play_id,
       sum(copies)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_versions,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       coalesce(count(DISTINCT caught_probability) > 1, false) AS score_changed
FROM versions
GROUP BY play_id
HAVING sum(copies) > 1
