-- uses: threshold_study
SELECT measure, sum(factor * value) AS recommended, current_threshold::DOUBLE AS current_threshold,
    CASE measure
        WHEN 'rich_share' THEN if(recommended <= 0.05, 'JUSTIFIED', 'CONSERVATIVE')
        WHEN 'voltage_min' THEN if(recommended >= 12.0, 'JUSTIFIED', 'TOO STRICT')
    END AS verdict
FROM threshold_study JOIN (VALUES
    ('rich_share', 'p95', 1, 0.05), ('rich_share', 'std', 2, 0.05), ('voltage_min', 'p5', 1, 12.0),
    ('stft', 'p5', 1, -8), ('lambda', 'p90', 1, 0.8)
) AS terms (measure, statistic, factor, current_threshold) USING (measure, statistic)
GROUP BY measure, current_threshold
