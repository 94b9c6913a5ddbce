-- uses: frame_flags
SELECT log_id, count(*) AS frames,
    count(*) FILTER (rich_idle_score >= 2) AS rich_frames,
    count(*) FILTER (low_battery_score >= 1) AS battery_frames,
    count(*) FILTER (rich_idle_score >= 2 AND low_battery_score >= 1) AS overlap_frames
FROM frame_flags
WHERE rich_idle_score IS NOT NULL AND low_battery_score IS NOT NULL
GROUP BY log_id
