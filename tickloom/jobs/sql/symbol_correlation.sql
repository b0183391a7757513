SELECT * FROM $correlations WHERE shared_returns >= 3
