"""A stored keyed table that takes upserts and deletes in place.

Rows lie in hash buckets of their keys.  A merge reduces the incoming changes to the
latest per key, reads only the buckets they touch, keeps per key the row with the larger
order, and replaces just those buckets.  Deletes are kept as tombstone rows
(``deleted = true``) so that a late or replayed older change can never resurrect a key
deleted by a newer one.  Merging the same changes twice gives the same table, so a
replayed micro-batch is harmless, and a merge that fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.cell_store import CELL, CellStore


class KeyedStore:
    """Upsert target at ``path``.

    ``schema`` lists the columns of the changes: keys, order, payload and
    ``deleted BOOLEAN``.  ``buckets`` is a matter of size, a few hundred MB in
    each, and must stay the same for as long as the table lives.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[str], buckets: int = 16):
        self.cells = CellStore(spark, path, schema)
        self.keys = list(keys)
        self.order = list(order)
        self.buckets = buckets

    def _latest(self, rows: DataFrame) -> DataFrame:
        order = F.struct(*[F.col(c) for c in self.order])
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*[F.col(c) for c in rows.columns]), order).alias("_r")).select("_r.*")

    def merge(self, changes: DataFrame) -> None:
        """Apply changes to the buckets of their keys."""
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in self.keys]), F.lit(self.buckets))
        latest = self._latest(changes.select(*self.cells.schema.fieldNames())).withColumn(CELL, bucket)
        touched = [row[0] for row in latest.select(CELL).distinct().collect()]
        self.cells.replace(self._latest(self.cells.read(touched).unionByName(latest)))

    def current(self) -> DataFrame:
        """Present rows (no tombstones), without the bookkeeping columns."""
        return self.cells.read().where(~F.col("deleted")).drop("deleted", CELL)
