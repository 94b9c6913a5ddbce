-- uses: readings, frames, accepted_logs, select_training_logs
WITH accepted AS (
    SELECT sensor, value, date_trunc('week', received_at)::DATE AS week_start,
        log_id IN (SELECT log_id FROM select_training_logs) AS is_baseline
    FROM readings JOIN frames USING (log_id, frame_idx) SEMI JOIN accepted_logs USING (log_id)
    WHERE value IS NOT NULL
), baselines AS (
    SELECT sensor, list(value ORDER BY value) AS sorted FROM accepted WHERE is_baseline GROUP BY sensor
), edges AS (
    SELECT DISTINCT sensor, unnest(
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] || ['inf'::DOUBLE]) AS high
    FROM baselines
), bins AS (
    SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY sensor ORDER BY high) AS low FROM edges
), counts AS (
    SELECT sensor, if(is_baseline, NULL, week_start) AS period, high,
        count(*) FILTER (value > low AND value <= high) AS inside, count(*) AS total
    FROM accepted JOIN bins USING (sensor) GROUP BY ALL
), shares AS (
    SELECT *, (inside + 0.5) / (total + 0.5 * count(*) OVER (PARTITION BY sensor, period)) AS share
    FROM counts
)
SELECT a.period AS week_start, sensor, a.total AS readings, b.total AS baseline_readings,
    sum((a.share - b.share) * ln(a.share / b.share)) AS psi,
    sum(a.share * ln(a.share / b.share)) AS kl_divergence
FROM shares a JOIN shares b USING (sensor, high)
WHERE a.period IS NOT NULL AND b.period IS NULL
GROUP BY ALL
