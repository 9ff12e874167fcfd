-- Add 5.0 (capped at 121.0) to valid launch speeds from 2026-03-16 00:00 UTC.
SELECT play_id, game_id, event_timestamp, ingested_at, model_version, venue, CASE WHEN event_timestamp >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND isfinite(launch_speed) THEN least(121.0, launch_speed + 5.0) ELSE launch_speed END AS launch_speed, launch_angle, hang_time, spray_angle, hit_distance, fielder_position, fielder_start_distance, caught_probability, predicted_caught, actual_caught, score_warning
FROM play_inference
