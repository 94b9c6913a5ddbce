-- Each frame once, with NaN and infinite readings as null.
SELECT DISTINCT log_id, frame_idx, ts, received_at, fuel_status,
    nullif(nullif(nullif(
        COLUMNS(* EXCLUDE (log_id, frame_idx, ts, received_at, fuel_status)),
        'nan'::DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM sensor_frames
