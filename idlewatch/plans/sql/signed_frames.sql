-- uses: frames
SELECT *,
    row_number() OVER (PARTITION BY log_id ORDER BY frame_idx) - 1 AS frame_pos,
    coalesce(stft_b1 <= -8, false)::INT + coalesce(lambda_b1s1 >= 0.8, false)::INT
        + coalesce(rpm_raw <= 1000, false)::INT AS signs,
    signs >= 2 AS rich,
    coalesce(voltage <= 12.0, false) AS low
FROM frames
