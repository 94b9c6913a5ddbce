-- uses: frames, deployed_forest_scores
SELECT log_id, setting.model, count(*) AS frames, count(score) > 0 AS is_scored,
    count(*) FILTER (score > setting.cutoff) AS anomalous_frames,
    anomalous_frames / count(*) AS anomaly_ratio,
    coalesce(avg(setting.cutoff - score), 0) AS mean_decision,
    anomaly_ratio > 0.10 AS is_flagged
FROM (SELECT *, unnest((SELECT list(c) FROM forest_cutoffs c)) AS setting FROM frames)
LEFT JOIN deployed_forest_scores USING (log_id, frame_idx)
GROUP BY log_id, setting.model
