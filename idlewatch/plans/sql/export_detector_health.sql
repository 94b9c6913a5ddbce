-- uses: journal
WITH marked AS (
    SELECT *,
        outcome <> 'reset' AND resets = max(resets) OVER (PARTITION BY instance_id) AS counted,
        count(latency) OVER (PARTITION BY instance_id ORDER BY entry_no DESC) <= 100 AS recent
    FROM journal
)
SELECT instance_id, count(*) FILTER (counted) AS predictions,
    count(*) FILTER (counted AND failed) AS errors,
    errors / greatest(predictions, 1) AS error_rate,
    predictions >= 10 AND error_rate > 0.5 AS breaker_open,
    coalesce(avg(latency) FILTER (recent), 0) AS avg_latency_ms,
    max(called_at) FILTER (outcome = 'ok') AS last_prediction_at
FROM marked
GROUP BY instance_id
