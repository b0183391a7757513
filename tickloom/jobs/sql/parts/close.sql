TIMESTAMPTZ '2025-03-05 21:00:00+00'
