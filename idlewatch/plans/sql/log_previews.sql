-- uses: signed_frames
SELECT * EXCLUDE (received_at, signs, rich, low) FROM signed_frames WHERE frame_pos < 50
