"""Structured Streaming jobs."""

from fleetlake.streaming.hourly import hourly_metrics_stream, read_hourly
from fleetlake.streaming.ingest_stream import ingest_stream, read_receipts

__all__ = ["hourly_metrics_stream", "ingest_stream", "read_hourly", "read_receipts"]
