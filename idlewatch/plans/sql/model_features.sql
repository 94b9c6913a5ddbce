-- uses: frame_features, accepted_logs, select_training_logs
SELECT log_id, frame_idx, log_id IN (SELECT log_id FROM select_training_logs) AS is_training,
    COLUMNS(
        * EXCLUDE (log_id, frame_idx, fuel_status, stft_sensor_pct, stft_sensor_low_flag)
    )::DOUBLE
FROM frame_features
WHERE log_id IN (SELECT log_id FROM accepted_logs)
