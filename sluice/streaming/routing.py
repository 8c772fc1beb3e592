"""Merging topic streams and routing records to per-topic handlers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_topics(*streams: DataFrame) -> DataFrame:
    """Merge streams, keeping duplicates, in no defined order (``UNION ALL``)."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def route_topics(df: DataFrame, handlers: Mapping[str, Callable[[DataFrame], DataFrame]],
                 topic_col: str = "topic") -> DataFrame:
    """Apply each topic's own handler to its records, then merge the results.

    Records of topics without a handler are dropped.  Every branch reads the
    same source with a pushed-down topic filter.
    """
    branches = [fn(df.where(F.col(topic_col) == t)) for t, fn in handlers.items()]
    return union_topics(*branches)
