-- uses: feature_values
WITH scaled AS (
    SELECT log_id, frame_idx, is_training, feature,
        stddev_pop(model_value) FILTER (is_training) OVER (PARTITION BY feature) AS deviation,
        (model_value - training_mean) / if(deviation < 1e-6, 1, deviation) AS value
    FROM feature_values
)
PIVOT scaled ON feature IN (
    'ambient_air_temp', 'rpm_raw', 'calc_load', 'ltft_b1', 'intake_air_temp', 'coolant_temp',
    'stft_b1', 'lambda_b1s2', 'baro_pressure', 'voltage', 'tps_rel', 'tps_abs', 'tps_abs_b',
    'lambda_b1s1', 'stft_b1s1', 'map_raw', 'abs_load', 'dtc_count', 'altitude', 'stft_pct',
    'stft_rolling_mean', 'stft_rolling_std', 'stft_ema', 'stft_low_flag', 'lambda_v',
    'lambda_rolling_mean', 'lambda_rich_flag', 'map_mbar', 'map_rolling_mean',
    'map_rolling_std', 'rpm', 'is_idle', 'rpm_delta', 'rpm_jerk', 'module_voltage',
    'voltage_low_flag', 'voltage_rolling_min', 'calc_load_pct', 'calc_load_rolling_mean',
    'rich_idle_score', 'low_battery_score'
) USING any_value(value) GROUP BY log_id, frame_idx, is_training
