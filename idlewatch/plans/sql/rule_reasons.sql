-- uses: log_figures
SELECT log_id, rule_fault AS fault_detected, list_filter([
    if(rule_fault, 'Fault: rich air-fuel mixture at idle plus low battery voltage',
        'No combined rich-idle + low-voltage fault detected'),
    CASE WHEN rich_ratio >= 0.05 THEN printf(
        'Rich mixture at idle detected: >=2 signals present in %.1f%% of frames', rich_ratio * 100)
    END,
    CASE WHEN voltage_min <= 12.0 THEN printf(
        'Low battery voltage observed: minimum %.2f V, %.1f%% of frames below threshold',
        voltage_min, low_ratio * 100)
    END
], lambda reason: reason IS NOT NULL) AS reasons
FROM log_figures
