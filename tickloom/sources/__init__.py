"""Tick sources: a landing directory, a Kafka broker, or Parquet archives of either."""
