-- Expected model from the registry's rollout time of fly_v2 (inclusive) and whether the row disagrees.
WITH change AS (SELECT max(rollout_at) AS change_at FROM model_versions WHERE model_version = 'fly_v2'),
e AS (
  SELECT play_id, ingested_at, event_timestamp, model_version,
         CASE WHEN event_timestamp IS NULL THEN NULL
              WHEN event_timestamp >= (SELECT change_at FROM change) THEN 'fly_v2' ELSE 'fly_v1' END AS expected_model
  FROM play_inference
)
SELECT *, CASE WHEN expected_model IS NOT NULL THEN expected_model <> model_version END AS mismatch FROM e
