-- uses: model_features
-- One row per accepted frame and model feature, under each way of filling gaps.
SELECT log_id, frame_idx, is_training, feature,
    coalesce(avg(value) FILTER (is_training) OVER (PARTITION BY feature), 0) AS training_mean,
    coalesce(value, avg(value) OVER (PARTITION BY log_id, feature), training_mean) AS scoring_value,
    if(is_training, coalesce(value, training_mean), scoring_value) AS model_value
FROM model_features
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (log_id, frame_idx, is_training))))
