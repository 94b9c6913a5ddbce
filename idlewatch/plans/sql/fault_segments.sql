-- uses: signed_frames
WITH shown AS (
    SELECT *, 'rich' AS indicator FROM signed_frames WHERE rich
    UNION ALL
    SELECT *, 'low_voltage' FROM signed_frames WHERE low
), runs AS (
    SELECT *, frame_pos - row_number() OVER (PARTITION BY log_id, indicator ORDER BY frame_idx) run
    FROM shown
)
SELECT log_id, indicator, min(frame_idx) AS first_frame_idx, max(frame_idx) AS last_frame_idx,
    count(*) AS frames, min(voltage) AS voltage_min
FROM runs
GROUP BY log_id, indicator, run
