-- uses: journal
SELECT call_id, instance_id, count(*) OVER since_reset AS predictions,
    count(*) FILTER (failed) OVER since_reset - failed::INT AS errors_before,
    errors_before / predictions AS error_rate,
    predictions >= 10 AND error_rate > 0.5 AND outcome <> 'invalid' AS use_fallback
FROM journal
WHERE outcome <> 'reset'
WINDOW since_reset AS (PARTITION BY instance_id, resets ORDER BY entry_no)
