-- Each of `ticks` once per rule, with the rule's measure and default threshold.
SELECT *, 'volume_spike' AS anomaly_type, volume::DOUBLE AS observed_value, 1e4 AS threshold, 'high' AS severity
FROM ticks
UNION ALL SELECT *, 'wide_spread', (ask - bid) / price, 2e-2, 'medium' FROM ticks
UNION ALL SELECT *, 'delayed_event', $delay, 60, 'medium' FROM ticks
UNION ALL SELECT *, 'price_jump', price, NULL, 'high' FROM ticks
