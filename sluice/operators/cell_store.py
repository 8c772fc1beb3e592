"""A stored table in cells that are replaced whole, each all at once.

A cell is a part of the table named by a number, such as a hash bucket or a
range of time.  ``append`` and ``replace`` write new files beside the old ones and then add one
small file to the table's log that says where they lie.  Readers follow the log, so they see either
the old cells or the new ones, and a write that fails halfway changes nothing.
Superseded files stay until the table is copied or dropped; nothing is overwritten, so
a replacement may be computed from the very cells it replaces.

One writer at a time is assumed, as a streaming query is for its own table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

# What was written, and the version from which on a cell's files count.
LOG_SCHEMA = "version long, since long, name string, folder string, cell long"
CELL = "cell"


class CellStore:
    """The table at ``path``; its rows have the columns ``schema`` and the long column ``cell``.

    ``partition_by`` names columns that get folders of their own within a cell.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.partition_by = list(partition_by)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException:  # nothing has been written yet
            return None

    def read(self, cells: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``cells``, or of all."""
        log, wanted = self._log(), None if cells is None else set(cells)
        since = F.max("since").over(Window.partitionBy(CELL))
        live = [] if log is None else log.withColumn("since", since).where("version >= since").collect()  # a row per cell and write
        paths = [f"{self.path}/{row.folder}/cell={row.cell}" for row in live if wanted is None or row.cell in wanted]
        if not paths:
            return self.spark.createDataFrame([], StructType([*self.schema.fields, StructField(CELL, LongType())]))
        found = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return found.withColumn(CELL, F.col(CELL).cast("long")).select(*self.schema.fieldNames(), CELL)

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Add ``rows`` to their cells.  A ``name`` that was appended before is not appended again, so that replays add nothing."""
        log = self._log()
        if name is None or log is None or log.where(F.col("name") == name).isEmpty():
            # adaptive execution splits large cells over several files and joins small ones
            self._write(rows.hint("rebalance", F.col(CELL), *self.partition_by), name, replaces=False)

    def replace(self, rows: DataFrame, laid_out: bool = False) -> None:
        """Put ``rows`` in place of all cells that they name; other cells stay as they are.

        With ``laid_out`` every partition of ``rows`` gives its own files.
        """
        self._write(rows if laid_out else rows.hint("rebalance", F.col(CELL), *self.partition_by), None, replaces=True)

    def _write(self, rows: DataFrame, name: str | None, replaces: bool) -> None:
        log = self._log()
        version = (0 if log is None else log.agg(F.max("version")).first()[0] or 0) + 1
        folder = f"written={version}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.fieldNames(), F.col(CELL).cast("long")).write.partitionBy(CELL, *self.partition_by).parquet(f"{self.path}/{folder}")
        new = self.spark.read.schema(StructType().add(CELL, "long")).parquet(f"{self.path}/{folder}").select(CELL).distinct()
        new.select(F.lit(version).cast("long").alias("version"), F.lit(version if replaces else 0).cast("long").alias("since"),
                   F.lit(name).cast("string").alias("name"), F.lit(folder).alias("folder"), CELL) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/log")
