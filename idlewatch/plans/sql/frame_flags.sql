-- uses: frames, rolling_statistics
WITH listed AS (
    SELECT *, 'stft_b1s1' IN sensors AND NOT 'stft_b1' IN sensors AS substituted FROM scan_logs
)
SELECT log_id, frame_idx,
    if('stft_b1' IN sensors, coalesce(stft_b1 <= -8, false), NULL)::INT AS stft_low_flag,
    if('lambda_b1s1' IN sensors, coalesce(lambda_b1s1 >= 0.8, false), NULL)::INT
        AS lambda_rich_flag,
    if('rpm_raw' IN sensors, coalesce(rpm_raw <= 1000, false), NULL)::INT AS is_idle,
    if('voltage' IN sensors, coalesce(voltage < 12.2, false), NULL)::INT AS voltage_low_flag,
    stft_low_flag + lambda_rich_flag + is_idle AS rich_idle_score,
    voltage_low_flag + coalesce(voltage_rolling_min < 12.2, false)::INT AS low_battery_score,
    if(substituted, stft_b1s1, NULL) AS stft_sensor_pct,
    if(substituted, coalesce(stft_b1s1 <= -8, false), NULL)::INT AS stft_sensor_low_flag
FROM frames JOIN listed USING (log_id) JOIN rolling_statistics USING (log_id, frame_idx)
