-- uses: frames
WITH deltas AS (
    SELECT log_id, frame_idx,
        coalesce(rpm_raw - lag(rpm_raw) OVER (PARTITION BY log_id ORDER BY frame_idx), 0) rpm_delta
    FROM frames
)
SELECT *,
    coalesce(rpm_delta - lag(rpm_delta) OVER (PARTITION BY log_id ORDER BY frame_idx), 0) rpm_jerk
FROM deltas
