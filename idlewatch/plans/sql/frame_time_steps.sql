-- uses: stream_clean_frames, merge_frame_corrections
SELECT session_id, frame_idx, ts,
    (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY frame_idx)) / 1e6
        AS step_seconds
FROM stream_clean_frames SEMI JOIN merge_frame_corrections USING (message_id)
