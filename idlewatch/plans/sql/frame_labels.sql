-- uses: signed_frames, evaluation_logs
SELECT log_id, frame_idx, (rich OR low)::INT AS label, positive::INT AS log_label
FROM signed_frames JOIN evaluation_logs USING (log_id)
