-- uses: signed_frames
SELECT log_id, file_name, collection, sensors,
    count(frame_idx) AS frames,
    count(*) FILTER (rich) AS rich_count,
    avg(rich::INT) AS rich_ratio,
    avg((signs > 0)::INT) AS any_sign_ratio,
    avg(low::INT) AS low_ratio,
    min(voltage) AS voltage_min,
    avg(voltage) AS voltage_mean,
    count(*) FILTER (dtc_count <> 0) / nullif(count(frame_idx), 0) AS trouble_fraction,
    [count(altitude), count(calc_load), count(coolant_temp), count(rpm_raw)] AS mandatory_counts,
    list_has_all(sensors, ['stft_b1', 'lambda_b1s1', 'rpm_raw']) AS has_signs,
    list_contains(sensors, 'voltage') AS has_voltage,
    coalesce(rich_ratio >= 0.05 AND voltage_min <= 12.0, false) AS rule_fault
FROM scan_logs LEFT JOIN signed_frames USING (log_id)
GROUP BY log_id, file_name, collection, sensors
