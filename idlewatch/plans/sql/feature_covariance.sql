-- uses: feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_samples,
    avg(a.model_value) AS mean_a, avg(b.model_value) AS mean_b,
    covar_pop(a.model_value, b.model_value) AS covariance
FROM feature_values a JOIN feature_values b USING (log_id, frame_idx, is_training)
WHERE is_training
GROUP BY ALL
