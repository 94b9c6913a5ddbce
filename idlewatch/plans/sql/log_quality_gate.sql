-- uses: log_figures
WITH checked AS (
    SELECT *,
        list_filter(mandatory, lambda s: NOT list_contains(sensors, s)) AS unlisted,
        list_filter(mandatory, lambda s, i: 100 * mandatory_counts[i] < 99 * frames) AS thin
    FROM (
        SELECT *, ['altitude', 'calc_load', 'coolant_temp', 'rpm_raw'] AS mandatory FROM log_figures
    )
)
SELECT log_id, frames,
    CASE WHEN len(unlisted) > 0 THEN 'missing_columns' WHEN frames = 0 THEN 'no_frames'
        WHEN len(thin) > 0 THEN 'low_coverage' ELSE 'ok' END AS status,
    if(len(unlisted) > 0, unlisted, thin) AS bad_sensors,
    list_min(mandatory_counts) / nullif(frames, 0) AS min_coverage,
    trouble_fraction
FROM checked
