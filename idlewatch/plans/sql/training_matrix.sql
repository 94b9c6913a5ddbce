-- uses: model_features
SELECT log_id, frame_idx, coalesce(
    COLUMNS(* EXCLUDE (log_id, frame_idx, is_training)),
    avg(COLUMNS(* EXCLUDE (log_id, frame_idx, is_training))) OVER (),
    0
)
FROM model_features
WHERE is_training
