"""Pagination over a fixed total order.

``assign_pages`` labels every row with its page without a single-task
window (see :mod:`sluice.operators.ordered`).  ``paginate`` fetches one page:
shallow pages plan as a top-k (``orderBy().offset().limit()``), which holds
only ``offset + size`` rows per task; deep pages use the distributed
numbering instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordered import positions

# Pages that end beyond this many rows are fetched by distributed numbering.
TOP_K_LIMIT = 1_000_000


def assign_pages(df: DataFrame, order: Sequence[Column | str], size: int, by: Sequence[str] = (),
                 position: str = "position") -> DataFrame:
    """Add ``position`` (1-based), ``page`` and ``page_count`` per ``by`` group."""
    if size < 1:
        raise ValueError("page size must be at least 1")
    numbered = positions(df, by, order, name=position, group_size="_group_rows")
    return numbered.select(
        *df.columns, position,
        F.ceil(F.col(position) / F.lit(size)).cast("int").alias("page"),
        F.ceil(F.col("_group_rows") / F.lit(size)).cast("int").alias("page_count"),
    )


def paginate(df: DataFrame, order: Sequence[Column | str], page: int, size: int,
             position: str = "position") -> DataFrame:
    """One page of ``df`` in ``order``, with the page clamped to ``[1, page_count]``.

    Empty input gives an empty page 1.  Adds ``page`` and ``position``.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    n = df.count()
    page_count = max(1, -(-n // size))
    page = min(max(page, 1), page_count)
    start = (page - 1) * size
    if start + size <= TOP_K_LIMIT:
        rows = df.orderBy(*order).offset(start).limit(size)
        # At most ``size`` rows remain, so one window over them is cheap.
        numbered = rows.withColumn(position, F.row_number().over(Window.orderBy(*order)) + F.lit(start))
    else:
        numbered = positions(df, [], order, name=position).where(
            (F.col(position) > start) & (F.col(position) <= start + size))
    return numbered.withColumn("page", F.lit(page).cast("int")).withColumn(position, F.col(position).cast("long"))
