-- uses: stream_clean_frames
SELECT * EXCLUDE (ts)
FROM stream_clean_frames
QUALIFY row_number() OVER (
    PARTITION BY session_id, frame_idx ORDER BY received_at DESC, message_id DESC
) = 1
