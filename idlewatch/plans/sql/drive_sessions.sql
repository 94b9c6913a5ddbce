-- uses: signed_frames
WITH paused AS (
    SELECT *, ts > lag(ts IGNORE NULLS) OVER in_log + INTERVAL 300 SECOND AS resumes
    FROM signed_frames JOIN scan_logs USING (log_id)
    WHERE list_has_all(sensors, ['stft_b1', 'lambda_b1s1', 'rpm_raw'])
    WINDOW in_log AS (PARTITION BY log_id ORDER BY frame_idx)
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY log_id ORDER BY frame_idx) AS session_no
    FROM paused
)
SELECT log_id, session_no, min(frame_idx) AS first_frame_idx, max(frame_idx) AS last_frame_idx,
    min(ts) AS started_at, max(ts) AS ended_at, count(*) AS frames,
    count(*) FILTER (rich) AS rich_idle_count, avg(rich::INT) AS rich_idle_ratio,
    avg(low::INT) AS low_voltage_ratio, min(voltage) AS low_voltage_min,
    coalesce(rich_idle_ratio >= 0.05 AND low_voltage_min <= 12.0, false) AS fault_detected
FROM numbered
GROUP BY log_id, session_no
