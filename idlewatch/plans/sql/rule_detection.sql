-- uses: log_quality_gate, decided_logs
SELECT log_id,
    if(gate.status = 'ok' AND decided.frames IS NULL, 'not_scorable', gate.status) AS status,
    decided.frames, rich_count AS rich_idle_count, rich_ratio AS rich_idle_ratio,
    low_ratio AS low_voltage_ratio, voltage_min AS low_voltage_min, rule_fault AS fault_detected
FROM log_quality_gate gate LEFT JOIN decided_logs decided USING (log_id)
