-- uses: readings, log_figures
WITH present AS (
    SELECT log_id, sensor, count(value) AS n FROM readings GROUP BY ALL
    UNION ALL
    SELECT log_id, 'fuel_status', count(fuel_status) FROM frames GROUP BY log_id
), listed AS (
    SELECT DISTINCT log_id, unnest(sensors) AS sensor, frames FROM log_figures
)
SELECT log_id, sensor, frames, frames - coalesce(n, 0) AS missing_count,
    100 * n / frames AS coverage_pct
FROM listed LEFT JOIN present USING (log_id, sensor)
WHERE sensor IN (SELECT sensor FROM present)
