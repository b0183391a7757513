"""Sinks that write ticks in the same formats that producers use."""
