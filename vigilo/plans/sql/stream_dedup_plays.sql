-- One row per play: the first version to arrive (least ingested_at).
SELECT * FROM play_inference QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY ingested_at) = 1
