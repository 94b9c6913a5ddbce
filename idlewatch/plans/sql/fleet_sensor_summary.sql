-- uses: readings, accepted_logs
SELECT coalesce(collection, 'unknown') AS collection, sensor,
    count(DISTINCT log_id) AS logs, count(*) AS readings,
    avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, max(value) AS max_value
FROM readings JOIN accepted_logs USING (log_id)
WHERE value IS NOT NULL
GROUP BY 1, 2
