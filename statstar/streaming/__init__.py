"""Structured Streaming versions of the incremental jobs.

Every job reads landed files as a file stream (new files are picked up from the
stream's file log, never by rescanning) and merges each micro-batch into a bucketed
table with ``foreachBatch``.  A replayed batch merges to the same table, so restarts
neither lose nor double anything, and reading costs the same after any number of batches.
"""

from statstar.streaming.jobs import (
    harmonize_stream, latest_values_stream, landing_windows_stream, fetch_monitor_stream,
    revision_events_stream, run_to_completion,
)

__all__ = [
    "harmonize_stream", "latest_values_stream",
    "landing_windows_stream", "fetch_monitor_stream", "revision_events_stream",
    "run_to_completion",
]
