-- uses: hybrid_verdicts, log_figures, frames
WITH filled AS (
    SELECT log_id, count(fuel_status)
        + count(coalesce(*COLUMNS(* EXCLUDE (log_id, frame_idx, ts, received_at, fuel_status)))) AS n
    FROM frames GROUP BY log_id
), problems AS (
    SELECT log_id, CASE
        WHEN frames = 0 THEN 'empty'
        WHEN frames < 3 THEN 'too_short'
        WHEN filled.n = 0 THEN 'all_missing'
        WHEN NOT has_signs THEN 'not_scorable'
    END AS problem
    FROM log_figures LEFT JOIN filled USING (log_id)
)
SELECT log_id, problem, problem IS NULL AND verdict.fault_detected AS fault_detected,
    problem IS NULL AND NOT is_scored AS fallback_used,
    CASE WHEN problem = 'not_scorable' THEN 'error' WHEN problem IS NOT NULL THEN 'none'
        WHEN NOT is_scored THEN 'degraded' ELSE verdict.confidence END AS confidence
FROM problems JOIN hybrid_verdicts verdict USING (log_id)
