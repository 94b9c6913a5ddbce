-- uses: detect_with_fallback, hybrid_verdicts, log_figures, rule_reasons
WITH details AS (
    SELECT log_id, rich_count AS rich_idle_count, rich_ratio AS rich_idle_ratio,
        low_ratio AS low_voltage_ratio, voltage_min AS low_voltage_min,
        if(is_scored, verdict.ml_anomaly_ratio, NULL) AS ml_anomaly_ratio,
        if(is_scored, verdict.ml_anomaly_score, NULL) AS ml_anomaly_score,
        printf('%.1f%% anomalous', verdict.ml_anomaly_ratio * 100) AS share,
        CASE answer.confidence
            WHEN 'high' THEN reasons || ['ML confirms anomaly (' || share || ' frames)']
            WHEN 'medium' THEN reasons || ['ML neutral (' || share || ')']
            WHEN 'degraded' THEN reasons || ['(fallback detector used)']
            WHEN 'low' THEN ['ML detects anomaly (' || share || ' frames)']
            ELSE reasons
        END AS reasons
    FROM detect_with_fallback answer JOIN hybrid_verdicts verdict USING (log_id)
    JOIN log_figures USING (log_id) JOIN rule_reasons USING (log_id)
    WHERE problem IS NULL
)
SELECT log_id, problem, confidence, details.* EXCLUDE (log_id, share)
FROM detect_with_fallback LEFT JOIN details USING (log_id)
