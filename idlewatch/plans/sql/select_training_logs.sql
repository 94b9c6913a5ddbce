-- uses: accepted_logs
SELECT log_id, frames, trouble_fraction = 0 AS trouble_free,
    if(has_signs, any_sign_ratio, NULL) AS rich_share, voltage_min, voltage_mean
FROM accepted_logs
WHERE collection = 'reference' AND frames >= 10
