SELECT event_id, symbol, event_time, anomaly_type, observed_value, threshold, severity, anomaly_hint
FROM $rule_measures
WHERE observed_value >= threshold OR (anomaly_type = 'price_jump' AND anomaly_hint = 'price_jump')
