-- uses: journal
SELECT instance_id, date_trunc('hour', called_at) AS hour_start, count(*) AS predictions,
    count(*) FILTER (failed) AS errors, errors / predictions AS error_rate,
    coalesce(avg(latency), 0) AS avg_latency_ms,
    predictions >= 10 AND error_rate > 0.5 AS is_unhealthy
FROM journal
WHERE outcome <> 'reset'
GROUP BY instance_id, hour_start
