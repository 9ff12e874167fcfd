-- Flip non-NULL labels where the keyed draw u('noise') (seed 7) is below 0.05.
SELECT play_id, game_id, event_timestamp, ingested_at, model_version, venue, launch_speed, launch_angle,
       hang_time, spray_angle, hit_distance, fielder_position, fielder_start_distance, caught_probability,
       predicted_caught,
       CASE WHEN actual_caught IS NOT NULL
             AND ('0x' || substr(md5('noise:7:' || play_id), 1, 8))::BIGINT / 4294967296.0 < 0.05
            THEN 1 - actual_caught ELSE actual_caught END AS actual_caught,
       score_warning
FROM play_inference
