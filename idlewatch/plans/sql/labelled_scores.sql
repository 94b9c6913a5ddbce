-- uses: forest_scores, frame_labels
SELECT label = 1 AS positive, score
FROM forest_scores JOIN frame_labels USING (log_id, frame_idx)
WHERE filling = 'zero'
