-- uses: signed_frames, decided_logs
SELECT log_id, frame_idx, frame_pos, signs AS rich_idle_score, voltage,
    rich AS rich_breach, low AS voltage_breach
FROM signed_frames SEMI JOIN decided_logs USING (log_id)
