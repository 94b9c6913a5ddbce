-- uses: log_figures, log_anomaly_ratios
SELECT log_id, rule_fault, coalesce(is_scored, false) AS is_scored,
    coalesce(anomaly_ratio, 0) AS ml_anomaly_ratio, coalesce(mean_decision, 0) AS ml_anomaly_score,
    ml_anomaly_ratio > 0.10 AS model_fault,
    CASE WHEN rule_fault AND model_fault THEN 'high' WHEN rule_fault THEN 'medium'
        WHEN model_fault THEN 'low' ELSE 'none' END AS confidence,
    rule_fault OR model_fault AS fault_detected
FROM log_figures LEFT JOIN (FROM log_anomaly_ratios WHERE model = 'forest_05') USING (log_id)
