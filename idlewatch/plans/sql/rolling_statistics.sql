-- uses: frames
SELECT log_id, frame_idx,
    avg(stft_b1) OVER recent AS stft_rolling_mean,
    stddev_pop(stft_b1) OVER recent AS stft_rolling_std,
    avg(lambda_b1s1) OVER recent AS lambda_rolling_mean,
    avg(map_raw) OVER recent AS map_rolling_mean,
    stddev_pop(map_raw) OVER recent AS map_rolling_std,
    avg(calc_load) OVER recent AS calc_load_rolling_mean,
    min(voltage) OVER recent AS voltage_rolling_min
FROM frames
WINDOW recent AS (PARTITION BY log_id ORDER BY frame_idx ROWS 4 PRECEDING)
