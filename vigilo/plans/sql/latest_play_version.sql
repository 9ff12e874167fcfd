-- One row per play: the version with the greatest ingested_at.
SELECT * FROM play_inference QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY ingested_at DESC) = 1
