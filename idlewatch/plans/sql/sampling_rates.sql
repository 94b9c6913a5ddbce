-- uses: frames
WITH steps AS (
    SELECT log_id,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY log_id ORDER BY frame_idx) AS micros
    FROM frames
)
SELECT log_id, count(*) AS frames, quantile_cont(micros, 0.5) / 1e6 AS median_step_sec,
    CASE WHEN median_step_sec > 0 THEN 1 / median_step_sec
        WHEN count(*) > 300 THEN 3 WHEN count(*) > 100 THEN 1.5 ELSE 1 END AS rate_hz,
    if(median_step_sec > 0, 'timestamps', 'length') AS rate_source
FROM steps
GROUP BY log_id
