-- uses: select_training_logs, frames
WITH pooled AS (
    SELECT * FROM frames SEMI JOIN select_training_logs USING (log_id)
), measured AS (
    SELECT unnest(['logs', 'rich_share', 'voltage_min', 'voltage_mean']) AS measure,
        unnest([1, rich_share, voltage_min, voltage_mean]) AS x
    FROM select_training_logs
    UNION ALL
    SELECT unnest(['stft', 'lambda']), unnest([stft_b1, lambda_b1s1]) FROM pooled
), wanted AS (
    SELECT measure, unnest(names) AS statistic
    FROM (VALUES
        ('logs', ['count']),
        ('rich_share', ['mean', 'std', 'p95', 'p99', 'max']),
        ('voltage_min', ['mean', 'std', 'p5', 'p10', 'min']),
        ('voltage_mean', ['mean', 'std']),
        ('stft', ['mean', 'std', 'p5', 'p10']),
        ('lambda', ['mean', 'std', 'p90', 'p95'])
    ) AS measures (measure, names)
)
SELECT measure, statistic, coalesce(CASE statistic
    WHEN 'count' THEN count(x) WHEN 'mean' THEN avg(x) WHEN 'std' THEN stddev_pop(x)
    WHEN 'min' THEN min(x) WHEN 'max' THEN max(x)
    WHEN 'p5' THEN quantile_cont(x, 0.05) WHEN 'p10' THEN quantile_cont(x, 0.10)
    WHEN 'p90' THEN quantile_cont(x, 0.90) WHEN 'p95' THEN quantile_cont(x, 0.95)
    WHEN 'p99' THEN quantile_cont(x, 0.99)
END, 0) AS value
FROM wanted LEFT JOIN measured USING (measure)
GROUP BY measure, statistic
