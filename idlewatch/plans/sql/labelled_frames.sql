-- uses: model_features, frame_labels
SELECT log_id, frame_idx, label,
    coalesce(COLUMNS(* EXCLUDE (log_id, frame_idx, is_training, label, log_label)), 0)
FROM model_features JOIN frame_labels USING (log_id, frame_idx)
