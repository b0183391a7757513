"""Storage layer: Parquet catalog tables and scratch directories on shared storage."""
