-- uses: hybrid_verdicts, decided_logs
SELECT * EXCLUDE (is_scored, model_fault) FROM hybrid_verdicts SEMI JOIN decided_logs USING (log_id)
