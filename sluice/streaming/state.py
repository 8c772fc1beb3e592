"""De-duplication of streams.  Its state lives in the query's checkpoint, so it survives restarts and lost executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

RECORD_ID = ["topic", "partition", "offset"]


def deduplicate_stream(df: DataFrame, keys: Sequence[str] = RECORD_ID, event_time: str | None = None,
                       delay: str | None = None) -> DataFrame:
    """Drop repeated records.

    Without ``event_time`` every key is remembered, so a copy is dropped
    however late it comes; with ``event_time`` and ``delay`` the state is
    bounded by the watermark and copies later than ``delay`` pass.
    """
    if event_time and delay:
        return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))
