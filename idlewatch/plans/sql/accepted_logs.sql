-- uses: log_figures, log_quality_gate
SELECT * FROM log_figures WHERE log_id IN (SELECT log_id FROM log_quality_gate WHERE status = 'ok')
