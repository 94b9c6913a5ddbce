-- uses: frames
-- One row per frame and numeric sensor, missing readings included.
SELECT log_id, frame_idx, sensor, value
FROM (SELECT * EXCLUDE (ts, received_at, fuel_status) FROM frames)
UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS(* EXCLUDE (log_id, frame_idx))))
