-- uses: window_detection
WITH counted AS (
    SELECT log_id, count(*) AS total_windows, count(*) FILTER (fault_detected) AS fault_windows,
        coalesce(avg(rich_ratio) FILTER (fault_detected), 0) AS avg_rich_ratio,
        min(voltage_min) FILTER (fault_detected) AS min_voltage
    FROM window_detection
    GROUP BY log_id
)
SELECT *, fault_windows / total_windows AS fault_window_ratio, fault_windows >= 2 AS fault_detected,
    format(if(fault_windows >= 2, 'Temporal fault detected: {}/{} windows show fault pattern',
        'No sustained fault: only {}/{} windows flagged (need ≥2)'),
        fault_windows, total_windows) AS reason
FROM counted
