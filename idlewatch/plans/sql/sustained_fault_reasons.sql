-- uses: detect_sustained_faults, strongest_fault_windows
SELECT log_id, fault_detected, list_concat([reason], list(
    printf('Window %d: frames %d-%d, rich=%.1f%%, voltage=%.1fV',
        place, start_pos, end_pos, rich_ratio * 100, voltage_min) ORDER BY place
) FILTER (place IS NOT NULL)) AS reasons
FROM detect_sustained_faults LEFT JOIN strongest_fault_windows USING (log_id)
GROUP BY log_id, fault_detected, reason
