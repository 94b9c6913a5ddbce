-- uses: feed_cells
WITH numbers AS (
    PIVOT feed_cells ON sensor IN (
        'ambient_air_temp', 'rpm_raw', 'calc_load', 'ltft_b1', 'intake_air_temp',
        'coolant_temp', 'stft_b1', 'lambda_b1s2', 'baro_pressure', 'voltage', 'tps_rel',
        'tps_abs', 'tps_abs_b', 'lambda_b1s1', 'stft_b1s1', 'map_raw', 'abs_load', 'dtc_count',
        'altitude'
    ) USING any_value(number) GROUP BY message_id
), messages AS (
    SELECT DISTINCT message_id, session_id, frame_idx, received_at, CASE
        WHEN regexp_full_match(
            ts_text, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})? *'
        ) AND NOT starts_with(trim(ts_text), '0000') THEN try_cast(trim(ts_text) AS TIMESTAMP)
    END AS ts
    FROM raw_frames
)
SELECT messages.*, numbers.* EXCLUDE (message_id), rest AS fuel_status
FROM messages JOIN numbers USING (message_id) JOIN feed_cells USING (message_id)
WHERE sensor = 'fuel_status'
