"""Running a streaming query until its source ends or a stop rule fires."""

from __future__ import annotations

from typing import Callable

from pyspark.sql.streaming import StreamingQuery


def run_until_done(query: StreamingQuery, should_stop: Callable[[], bool] | None = None, poll_seconds: float = 0.2) -> None:
    """Wait for ``query``; stop it from this thread once ``should_stop()``.

    With an ``availableNow`` trigger the query ends by itself when the source
    is exhausted; with a processing-time trigger it runs until the stop rule
    fires.  A failure of the query is raised here."""
    while query.isActive:
        if should_stop is not None and should_stop():
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
