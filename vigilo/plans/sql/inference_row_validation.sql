-- Per row: the first failing check (NULL when the row is valid).
WITH v AS (
  SELECT l.play_id, l.ingested_at, CASE WHEN l.event_timestamp IS NULL THEN 'null_timestamp'
            WHEN r.model_version IS NULL THEN 'unknown_model'
            WHEN l.caught_probability IS NOT NULL AND (NOT isfinite(l.caught_probability)
                 OR l.caught_probability < 0 OR l.caught_probability > 1) THEN 'bad_score'
            WHEN (l.caught_probability IS NULL) <> (l.predicted_caught IS NULL)
                 OR (l.predicted_caught IS NOT NULL AND l.predicted_caught NOT IN (0, 1))
                 OR (l.predicted_caught IS NOT NULL AND l.caught_probability IS NOT NULL
                     AND l.predicted_caught <> CASE WHEN l.caught_probability >= r.decision_threshold THEN 1 ELSE 0 END)
                 THEN 'bad_prediction'
            WHEN l.actual_caught IS NOT NULL AND l.actual_caught NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM play_inference l LEFT JOIN model_versions r ON r.model_version = l.model_version
)
SELECT play_id, ingested_at, reason IS NULL AS valid, reason FROM v
