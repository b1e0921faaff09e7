"""Structured Streaming jobs."""

from spendscope.streaming.lines import ingest_lines, latest_lines

__all__ = ["ingest_lines", "latest_lines"]
