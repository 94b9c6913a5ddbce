-- uses: journal
SELECT call_id, instance_id, called_at, (count(*) OVER history)::INT AS history_size,
    avg(latency) OVER history AS avg_latency_ms
FROM journal
WHERE latency IS NOT NULL
WINDOW history AS (PARTITION BY instance_id ORDER BY entry_no ROWS 99 PRECEDING)
