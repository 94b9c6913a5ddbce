-- uses: log_threshold_grid, evaluation_logs
WITH outcomes AS (
    SELECT threshold_pct, fault_detected AS flagged, positive
    FROM log_threshold_grid JOIN evaluation_logs USING (log_id)
    WHERE voltage_limit = 12.0
)
SELECT threshold_pct,
    count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
    count(*) FILTER (NOT flagged AND positive) AS fn,
    count(*) FILTER (NOT flagged AND NOT positive) AS tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    if(max(f1) OVER () = 0, threshold_pct = 5,
        row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1) AS is_best
FROM outcomes
GROUP BY threshold_pct
