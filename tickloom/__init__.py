"""Spark pipelines that ingest and clean raw market ticks and produce metrics, alerts and audits."""

from tickloom.settings import Broker, Site, Thresholds

__all__ = ["Broker", "Site", "Thresholds"]
