-- uses: frame_features
SELECT log_id, frame_idx,
    stft_pct, stft_rolling_mean, stft_rolling_std, stft_ema, stft_low_flag, lambda_v,
    lambda_rolling_mean, lambda_rich_flag, map_mbar, map_rolling_mean, map_rolling_std, rpm,
    is_idle, rpm_delta, rpm_jerk, module_voltage, voltage_low_flag, voltage_rolling_min,
    calc_load_pct, calc_load_rolling_mean, rich_idle_score, low_battery_score, stft_sensor_pct,
    stft_sensor_low_flag
FROM frame_features
