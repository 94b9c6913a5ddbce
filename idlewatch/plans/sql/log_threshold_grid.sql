-- uses: decided_logs, frames
WITH limits AS (
    SELECT log_id, voltage_limit,
        count(*) FILTER (voltage <= voltage_limit) / count(*) AS low_voltage_ratio
    FROM (SELECT *, unnest([11.5, 12.0, 12.2]::DOUBLE[]) AS voltage_limit FROM frames)
    GROUP BY ALL
)
SELECT log_id, threshold_pct, voltage_limit, rich_ratio, voltage_min, low_voltage_ratio,
    coalesce(100 * rich_count >= threshold_pct * frames AND voltage_min <= voltage_limit, false)
        AS fault_detected
FROM (SELECT *, unnest([3, 5, 8, 10, 12, 15]) AS threshold_pct FROM decided_logs WHERE has_voltage)
JOIN limits USING (log_id)
