"""Models trained on cleaned tick data."""
