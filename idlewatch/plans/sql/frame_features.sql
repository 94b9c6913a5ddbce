-- uses: frames, frame_flags, rolling_statistics, fuel_trim_ema, rpm_changes
SELECT frames.* EXCLUDE (ts, received_at), frame_flags.* EXCLUDE (log_id, frame_idx),
    if('stft_b1' IN sensors, stft_b1, NULL) AS stft_pct,
    if('stft_b1' IN sensors, stft_rolling_mean, NULL) AS stft_rolling_mean,
    if('stft_b1' IN sensors, stft_rolling_std, NULL) AS stft_rolling_std,
    if('stft_b1' IN sensors, stft_ema, NULL) AS stft_ema,
    if('lambda_b1s1' IN sensors, lambda_b1s1, NULL) AS lambda_v,
    if('lambda_b1s1' IN sensors, lambda_rolling_mean, NULL) AS lambda_rolling_mean,
    if('map_raw' IN sensors, map_raw, NULL) AS map_mbar,
    if('map_raw' IN sensors, map_rolling_mean, NULL) AS map_rolling_mean,
    if('map_raw' IN sensors, map_rolling_std, NULL) AS map_rolling_std,
    if('rpm_raw' IN sensors, rpm_raw, NULL) AS rpm,
    if('rpm_raw' IN sensors, rpm_delta, NULL) AS rpm_delta,
    if('rpm_raw' IN sensors, rpm_jerk, NULL) AS rpm_jerk,
    if('voltage' IN sensors, voltage, NULL) AS module_voltage,
    if('voltage' IN sensors, voltage_rolling_min, NULL) AS voltage_rolling_min,
    if('calc_load' IN sensors, calc_load, NULL) AS calc_load_pct,
    if('calc_load' IN sensors, calc_load_rolling_mean, NULL) AS calc_load_rolling_mean
FROM frames
JOIN scan_logs USING (log_id)
JOIN frame_flags USING (log_id, frame_idx)
JOIN rolling_statistics USING (log_id, frame_idx)
JOIN fuel_trim_ema USING (log_id, frame_idx)
JOIN rpm_changes USING (log_id, frame_idx)
