-- uses: windows_by_setting
SELECT * EXCLUDE (window_sec, overlap_pct)
FROM windows_by_setting
WHERE window_sec = 30 AND overlap_pct = 50
