-- uses: frame_labels
SELECT label, count(log_id) AS frames,
    count(log_id) / nullif(sum(count(log_id)) OVER (), 0) AS share
FROM (VALUES (0), (1)) AS labels (label) LEFT JOIN frame_labels USING (label)
GROUP BY label
