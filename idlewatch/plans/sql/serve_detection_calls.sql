-- uses: journal, detect_with_fallback, log_figures
WITH RECURSIVE entries AS (
    SELECT * FROM journal JOIN (SELECT DISTINCT call_id, log_id FROM detector_calls) USING (call_id)
), requests AS MATERIALIZED (
    SELECT call_id, instance_id, log_id, called_at, resets, fault_detected, confidence, rule_fault,
        row_number() OVER (PARTITION BY instance_id, resets ORDER BY entry_no) AS predictions,
        CASE WHEN problem = 'not_scorable' THEN 'error'
            WHEN problem IS NOT NULL OR confidence IS NULL THEN 'invalid'
            WHEN fallback_used THEN 'fallback' ELSE 'ok' END AS undiverted
    FROM entries LEFT JOIN detect_with_fallback USING (log_id) LEFT JOIN log_figures USING (log_id)
    WHERE outcome <> 'reset'
), counters AS (
    SELECT instance_id, resets, predictions, 0::BIGINT AS errors_before
    FROM requests WHERE predictions = 1
    UNION ALL
    SELECT instance_id, resets, predictions + 1, errors_before + (
        undiverted IN ('fallback', 'error')
        OR undiverted = 'ok' AND predictions >= 10 AND errors_before / predictions > 0.5)::INT
    FROM counters JOIN requests USING (instance_id, resets, predictions)
), served AS (
    SELECT *, predictions >= 10 AND errors_before / predictions > 0.5 AS breaker_open,
        if(undiverted = 'ok' AND breaker_open, 'fallback', undiverted) AS outcome
    FROM requests JOIN counters USING (instance_id, resets, predictions)
)
SELECT call_id, instance_id, log_id, called_at, outcome, predictions, errors_before, breaker_open,
    if(outcome = 'fallback', rule_fault, coalesce(fault_detected, false)) AS fault_detected,
    if(outcome = 'fallback', 'degraded', coalesce(confidence, 'none')) AS confidence
FROM served
UNION ALL BY NAME
SELECT call_id, instance_id, log_id, called_at, outcome FROM entries WHERE outcome = 'reset'
