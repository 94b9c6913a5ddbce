-- uses: sampling_rates, signed_frames, log_figures
WITH shapes AS (
    SELECT log_id, frames, rate_hz, window_sec, overlap_pct,
        if(rate_source = 'length', floor(window_sec * rate_hz)::BIGINT,
            window_sec * 2000000 // round(median_step_sec * 2e6)::BIGINT) AS width,
        width * (100 - overlap_pct) // 100 AS step
    FROM (
        SELECT *, unnest([10, 10, 30, 30]) AS window_sec, unnest([0, 50, 0, 50]) AS overlap_pct
        FROM sampling_rates SEMI JOIN (FROM log_figures WHERE has_signs) USING (log_id)
    )
), bounds AS (
    SELECT *, start_pos // step AS window_no, least(start_pos + width, frames) AS end_pos
    FROM (SELECT *, unnest(range(0, frames, step)) AS start_pos FROM shapes WHERE step > 0)
    WHERE start_pos = 0 OR start_pos - step + width < frames
), judged AS (
    SELECT log_id, window_sec, overlap_pct, window_no, start_pos, end_pos,
        (end_pos - start_pos) / rate_hz AS duration_sec,
        avg(rich::INT) AS rich_ratio, min(voltage) AS voltage_min
    FROM (SELECT DISTINCT *, unnest(range(start_pos, end_pos)) AS frame_pos FROM bounds)
    JOIN signed_frames USING (log_id, frame_pos)
    GROUP BY ALL
)
SELECT *,
    coalesce(rich_ratio >= 0.05 AND voltage_min <= 12.0, false) AS fault_detected,
    CASE WHEN rich_ratio > 0.10 AND voltage_min < 11.5 THEN 'high'
        WHEN rich_ratio > 0.05 OR voltage_min < 12.0 THEN 'medium' ELSE 'low' END AS confidence
FROM judged
