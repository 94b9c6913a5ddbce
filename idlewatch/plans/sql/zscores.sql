-- uses: feature_values
SELECT log_id, frame_idx, feature, if(
    stddev_pop(scoring_value) OVER log < 1e-6, 0,
    abs(scoring_value - avg(scoring_value) OVER log) / stddev_pop(scoring_value) OVER log
) AS zscore
FROM feature_values
WINDOW log AS (PARTITION BY log_id, feature)
