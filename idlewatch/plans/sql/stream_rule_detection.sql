-- uses: rule_detection
SELECT * FROM rule_detection WHERE log_id IN (SELECT log_id FROM sensor_frames)
