-- uses: rule_reasons, decided_logs
SELECT * FROM rule_reasons SEMI JOIN decided_logs USING (log_id)
