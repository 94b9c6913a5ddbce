-- uses: signed_frames
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT log_id, frame_idx, frame_pos, stft_b1,
        count(stft_b1) OVER (PARTITION BY log_id ORDER BY frame_idx) AS reading_no
    FROM signed_frames
), smoothed AS (
    SELECT log_id, reading_no, frame_pos, stft_b1 AS stft_ema
    FROM numbered WHERE reading_no = 1 AND stft_b1 IS NOT NULL
    UNION ALL
    SELECT x.log_id, x.reading_no, x.frame_pos,
        (pow(0.875, x.frame_pos - y.frame_pos) * stft_ema + 0.125 * stft_b1)
            / (pow(0.875, x.frame_pos - y.frame_pos) + 0.125)
    FROM smoothed y JOIN numbered x ON x.log_id = y.log_id AND x.reading_no = y.reading_no + 1
    WHERE stft_b1 IS NOT NULL
)
SELECT log_id, frame_idx, stft_ema FROM numbered LEFT JOIN smoothed USING (log_id, reading_no)
