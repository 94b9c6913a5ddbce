-- Each cell of each distinct message: as it arrived, as cleaned text and as a number.
WITH cells AS (
    SELECT message_id, session_id, sensor, cell
    FROM (SELECT DISTINCT * EXCLUDE (frame_idx, ts_text, received_at) FROM raw_frames)
    UNPIVOT INCLUDE NULLS (cell FOR sensor IN (COLUMNS(* EXCLUDE (message_id, session_id))))
), cleaned AS (
    SELECT *, nullif(nullif(nullif(
        cell.regexp_replace('null', '', 'gi').replace(',', '.')
            .regexp_replace('^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
            .replace(' °C', '').replace(' %', '').replace(' V', '')
            .replace(' mbar', '').replace(' rpm', '').replace(' m', ''),
        ''), 'N/A'), 'nan') AS rest
    FROM cells
)
SELECT *, CASE
    WHEN regexp_full_match(rest, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(rest AS DOUBLE))
    THEN try_cast(rest AS DOUBLE)
END AS number
FROM cleaned
