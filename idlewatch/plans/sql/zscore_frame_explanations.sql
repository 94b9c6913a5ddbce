-- uses: zscores, fault_timeline
SELECT log_id, frame_idx, feature, zscore, row_number() OVER (
    PARTITION BY log_id, frame_idx ORDER BY round(zscore, 6) DESC, feature
)::INT AS place
FROM zscores JOIN fault_timeline USING (log_id, frame_idx)
WHERE rich_breach OR voltage_breach
QUALIFY place <= 10
