-- uses: deployed_forest_scores, readings
SELECT log_id, frame_idx, received_at, score,
    score - (SELECT cutoff FROM forest_cutoffs WHERE model = 'forest_01') AS margin
FROM deployed_forest_scores JOIN frames USING (log_id, frame_idx)
ANTI JOIN (FROM readings WHERE value IS NULL) USING (log_id, frame_idx)
WHERE score > (SELECT cutoff FROM forest_cutoffs WHERE model = 'forest_01')
