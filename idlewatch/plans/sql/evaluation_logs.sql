-- uses: decided_logs
SELECT *, collection = 'fault' AS positive
FROM decided_logs
WHERE has_voltage AND (collection = 'fault' OR collection = 'reference' AND frames >= 10)
