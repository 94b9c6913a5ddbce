-- uses: decided_logs, detect_sustained_faults, detect_hybrid
WITH counted AS (
    SELECT coalesce(collection, 'unknown') AS collection, rule_fault,
        coalesce(sustained.fault_detected, false) AS sustained_fault,
        confidence AS hybrid_confidence, count(*) AS logs, sum(frames)::BIGINT AS frames
    FROM decided_logs JOIN detect_hybrid USING (log_id, rule_fault)
    LEFT JOIN detect_sustained_faults sustained USING (log_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, logs / sum(logs) OVER (PARTITION BY collection) AS collection_share FROM counted
