"""Incremental jobs on Structured Streaming."""
from tallyspark.streaming.latest_reports import (
    latest_reports_updates,
    read_latest_reports,
    snapshot_latest_reports,
    start_latest_reports,
)

__all__ = [
    "latest_reports_updates",
    "read_latest_reports",
    "snapshot_latest_reports",
    "start_latest_reports",
]
