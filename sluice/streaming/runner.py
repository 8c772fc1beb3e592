"""Starting, waiting for, stopping and restarting streaming queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: ``"available_now"`` drains what is there and stops,
    an interval such as ``"10 seconds"`` runs a micro-batch per interval, and
    ``None`` runs micro-batches as fast as possible."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_stream(writer: DataStreamWriter, name: str | None = None, trigger: str | None = "10 seconds",
               wait: bool = True, timeout: float | None = None) -> StreamingQuery:
    """Start a named append query and, by default, wait for it to end.

    With ``trigger="available_now"`` the query ends once the input present at
    start is processed; with an interval it runs until stopped or ``timeout``.
    """
    if name:
        writer = writer.queryName(name)
    query = with_trigger(writer, trigger).start()
    if wait:
        query.awaitTermination(timeout)
    return query


def committed_batches(query: StreamingQuery) -> int:
    """Micro-batches with input that the query has finished and committed."""
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout: float = 300.0,
                       poll: float = 0.2) -> int:
    """Stop ``query`` once ``batches`` micro-batches with input have committed.

    Returns the number of committed batches seen before the stop.
    """
    deadline = time.monotonic() + timeout
    while committed_batches(query) < batches:
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            break
        if time.monotonic() > deadline:
            raise TimeoutError(f"query {query.name} made no progress in {timeout} s")
        time.sleep(poll)
    seen = committed_batches(query)
    query.stop()
    return seen
