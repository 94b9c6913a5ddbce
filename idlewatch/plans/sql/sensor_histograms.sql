-- uses: readings
WITH ranged AS (
    SELECT log_id, sensor, value,
        if(min(value) OVER log = max(value) OVER log, 0.5, 0) AS widening,
        min(value) OVER log - widening AS range_low,
        max(value) OVER log + widening AS range_high
    FROM readings
    WHERE sensor IN ('stft_b1', 'lambda_b1s1') AND value IS NOT NULL
    WINDOW log AS (PARTITION BY log_id, sensor)
)
SELECT log_id, sensor, bin_no::INT AS bin_no, range_low, range_high,
    count(*) FILTER (
        bin_no = least(29, floor(30 * (value - range_low) / (range_high - range_low) + 1e-9))
    ) AS readings
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranged)
GROUP BY ALL
