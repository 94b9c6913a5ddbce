-- uses: windows_by_setting, evaluation_logs
WITH counted AS (
    SELECT log_id, positive, window_sec, overlap_pct, count(*) FILTER (fault_detected) AS faulty
    FROM (
        SELECT *, unnest([10, 10, 30, 30]) AS window_sec, unnest([0, 50, 0, 50]) AS overlap_pct
        FROM evaluation_logs
    ) LEFT JOIN windows_by_setting USING (log_id, window_sec, overlap_pct)
    GROUP BY ALL
), outcomes AS (
    SELECT *, faulty >= min_windows AS flagged
    FROM (SELECT *, unnest([1, 2, 3]) AS min_windows FROM counted)
)
SELECT window_sec, overlap_pct, min_windows,
    count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
    count(*) FILTER (NOT flagged AND positive) AS fn,
    count(*) FILTER (NOT flagged AND NOT positive) AS tn,
    tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM outcomes
GROUP BY window_sec, overlap_pct, min_windows
