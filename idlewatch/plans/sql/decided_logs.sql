-- uses: accepted_logs
SELECT * FROM accepted_logs WHERE has_signs
