-- uses: incremental_features, log_previews
SELECT features.*, frame_pos
FROM incremental_features features JOIN log_previews USING (log_id, frame_idx)
