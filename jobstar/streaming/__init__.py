"""Structured Streaming versions of the ingest jobs.

Each stream keeps its progress in a checkpoint folder, so a restarted query
skips what it already processed, and writes to an append-only sink.  The
``availableNow`` trigger drains what has arrived and stops, which is how a
scheduled run uses them; a continuously running deployment uses a
processing-time trigger instead.
"""
