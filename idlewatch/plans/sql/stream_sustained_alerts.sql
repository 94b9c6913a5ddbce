-- uses: stream_window_detection
SELECT log_id, lag(window_start) OVER faulty AS first_fault_at, window_end AS alert_at,
    rich_ratio, voltage_min
FROM stream_window_detection
WHERE fault_detected
WINDOW faulty AS (PARTITION BY log_id ORDER BY window_start)
QUALIFY row_number() OVER faulty = 2
