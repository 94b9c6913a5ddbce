-- uses: log_figures, select_training_logs
SELECT row_number() OVER (ORDER BY file_name NULLS LAST, log_id)::INT AS place,
    log_id, file_name, frames, log_id IN (SELECT log_id FROM select_training_logs) AS is_usable
FROM log_figures
WHERE collection = 'reference'
QUALIFY place <= 5
