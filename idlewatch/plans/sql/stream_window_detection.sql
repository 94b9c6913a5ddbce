-- uses: signed_frames
WITH members AS (
    SELECT *, make_timestamp(unnest([0, -15000000]) + epoch_us(ts) // 15000000 * 15000000) AS opens
    FROM signed_frames
    WHERE received_at BETWEEN ts AND ts + INTERVAL 60 SECOND
), judged AS (
    SELECT log_id, opens AS window_start, opens + INTERVAL 30 SECOND AS window_end,
        count(*) AS frames, avg(rich::INT) AS rich_ratio, min(voltage) AS voltage_min
    FROM members
    GROUP BY log_id, opens
)
SELECT *,
    coalesce(rich_ratio >= 0.05 AND voltage_min <= 12.0, false) AS fault_detected,
    CASE WHEN rich_ratio > 0.10 AND voltage_min < 11.5 THEN 'high'
        WHEN rich_ratio > 0.05 OR voltage_min < 12.0 THEN 'medium' ELSE 'low' END AS confidence
FROM judged
