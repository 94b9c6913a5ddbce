-- Each journal entry once, numbered per instance and with the resets up to it.
SELECT call_id, instance_id, called_at, outcome,
    outcome IN ('fallback', 'error') AS failed,
    if(outcome = 'ok' AND isfinite(latency_ms), latency_ms, NULL) AS latency,
    row_number() OVER calls AS entry_no,
    count(*) FILTER (outcome = 'reset') OVER calls AS resets
FROM (SELECT DISTINCT * FROM detector_calls)
WINDOW calls AS (PARTITION BY instance_id ORDER BY called_at, call_id)
