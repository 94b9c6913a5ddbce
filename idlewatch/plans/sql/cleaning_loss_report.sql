-- uses: feed_cells
WITH judged AS (
    SELECT *, rest IS NOT NULL AND number IS NULL AS unreadable,
        count(*) OVER (PARTITION BY sensor, cell) AS copies
    FROM feed_cells WHERE sensor <> 'fuel_status'
)
SELECT sensor, count(*) - count(cell) AS null_cells, count(cell) - count(rest) AS missing_cells,
    count(*) FILTER (unreadable) AS unreadable_cells, count(number) AS parsed_cells,
    count(DISTINCT session_id) FILTER (unreadable) AS sessions_affected,
    first(cell ORDER BY copies DESC, cell) FILTER (unreadable) AS top_unreadable
FROM judged
GROUP BY sensor
