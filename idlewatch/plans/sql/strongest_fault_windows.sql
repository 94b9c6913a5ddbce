-- uses: window_detection
WITH faulty AS (
    SELECT log_id, window_no, start_pos, end_pos, rich_ratio, voltage_min,
        rich_ratio + (voltage_min < 12.0)::INT AS strength
    FROM window_detection WHERE fault_detected
)
SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY strength DESC, window_no)::INT AS place
FROM faulty
QUALIFY place <= 3 AND count(*) OVER (PARTITION BY log_id) >= 2
