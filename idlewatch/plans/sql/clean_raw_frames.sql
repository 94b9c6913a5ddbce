-- uses: stream_clean_frames
SELECT * EXCLUDE (received_at, ts) FROM stream_clean_frames
