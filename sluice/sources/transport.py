"""Message-topic transports and the topic source.

Every topic source returns the public Kafka record envelope::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
    timestamp TIMESTAMP, timestampType INT

Two transports share that shape:

* :class:`KafkaTransport` only sets the options of Spark's Kafka source and
  sink (``format("kafka")``).  It needs the Kafka connector on the classpath.
* :class:`FileTransport` keeps topics as folders of Parquet envelope files,
  ``<root>/<topic>/``.  It is the offline stand-in used for tests, replays
  and bulk back-fills, and it can also read a landed record log (one folder of
  envelope files holding many topics) through :meth:`FileTransport.record_log`.

Starting positions follow Kafka's ``startingOffsets`` forms: ``"earliest"``,
``"latest"`` or a mapping ``{topic: {partition: offset}}`` where ``-2`` means
earliest and ``-1`` latest.  The mapping is bounded by the number of topic
partitions, never by the number of records.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# What a micro-batch reads at most, unless it is a single file.
BATCH_BYTES = 16 << 30

EARLIEST = -2
LATEST = -1


def _as_list(topics: str | Iterable[str]) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics)


STARTS = "topic STRING, partition INT, start BIGINT"


def saved_offsets(spark: SparkSession, path: str) -> dict[tuple[str, int], int]:
    """The start offsets that an earlier run left at ``path``; none if it never got that far."""
    try:
        return {(r["topic"], r["partition"]): r["start"] for r in spark.read.schema(STARTS).parquet(path).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


class KafkaTransport:
    """Spark's Kafka source and sink, configured from broker settings."""

    def __init__(self, bootstrap_servers: str, options: Mapping[str, str] | None = None):
        self.bootstrap_servers = bootstrap_servers
        self.options = dict(options or {})

    def _reader(self, reader, topics, starting, group_id):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        reader = reader.option("subscribe", ",".join(_as_list(topics)))
        if isinstance(starting, Mapping):
            reader = reader.option("startingOffsets", json.dumps(
                {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting.items()}))
        else:
            reader = reader.option("startingOffsets", starting)
        if group_id:
            reader = reader.option("kafka.group.id", group_id)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    def stream(self, spark: SparkSession, topics, starting="latest", group_id=None,
               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark.readStream, topics, starting, group_id)
        return reader.load().select(*ENVELOPE_COLUMNS)

    def batch(self, spark: SparkSession, topics, starting="earliest") -> DataFrame:
        reader = self._reader(spark.read, topics, starting, None)
        return reader.load().select(*ENVELOPE_COLUMNS)

    def sink(self, df: DataFrame, topic: str, checkpoint: str):
        """A ``DataStreamWriter`` producing ``key``/``value`` rows to ``topic``."""
        writer = (df.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("topic", topic)
                  .option("checkpointLocation", checkpoint))
        for k, v in self.options.items():
            writer = writer.option(k, v)
        return writer


class FileTransport:
    """Topics as folders of Parquet envelope files under ``root``.

    ``record_log`` points the transport at envelope files of many topics
    (``glob`` picks the files, or folders of files, below the root); such a
    transport is read only.  ``max_files_per_trigger`` caps the files one micro-batch reads,
    in place of ``BATCH_BYTES``.
    """

    def __init__(self, root: str, record_log_glob: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.root = root.rstrip("/")
        self.record_log_glob = record_log_glob
        self.max_files_per_trigger = max_files_per_trigger

    @classmethod
    def record_log(cls, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> "FileTransport":
        return cls(folder, record_log_glob=glob, max_files_per_trigger=max_files_per_trigger)

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    # -- reading ---------------------------------------------------------
    def _read(self, reader, topics: list[str], streaming: bool) -> DataFrame:
        reader = reader.schema(ENVELOPE).format("parquet")
        if streaming and self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        elif streaming:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if self.record_log_glob is not None:
            df = reader.load(f"{self.root}/{self.record_log_glob}")
            return df if topics is None else df.where(F.col("topic").isin(topics))
        if topics is None:
            raise ValueError("a topic-folder transport needs the topics to read")
        frames = [reader.option("recursiveFileLookup", "true").load(self.topic_path(t))
                  .where(F.col("topic") == t) for t in topics]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def end_offsets(self, spark: SparkSession, topics) -> DataFrame:
        """``(topic, partition, end_offset)``: the next offset of every partition."""
        df = self._read(spark.read, _as_list(topics), streaming=False)
        return df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))

    def stream(self, spark: SparkSession, topics, starting="latest", group_id=None,
               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
        """An envelope stream of ``topics`` from ``starting``.

        ``"latest"`` is each partition's end offset when the query first
        starts; it is saved beside ``checkpoint`` so a restart keeps it.
        ``topics=None`` reads every topic of a record log.
        """
        topics = None if topics is None else _as_list(topics)
        transport = self
        if max_files_per_trigger is not None:
            transport = FileTransport(self.root, self.record_log_glob, max_files_per_trigger)
        df = transport._read(spark.readStream, topics, streaming=True)
        if starting == "earliest":
            return df
        if starting == "latest":
            starting = {t: {} for t in topics}
        return df.where(transport._start_condition(spark, topics, starting, checkpoint))

    def batch(self, spark: SparkSession, topics, starting="earliest") -> DataFrame:
        topics = None if topics is None else _as_list(topics)
        df = self._read(spark.read, topics, streaming=False)
        if starting == "earliest":
            return df
        if starting == "latest":
            starting = {t: {} for t in topics}
        return df.where(self._start_condition(spark, topics, starting, None))

    def _start_condition(self, spark, topics, starting: Mapping, checkpoint) -> Column:
        """A filter ``offset >= start`` built from per-partition start offsets.

        Partitions given as ``-1`` (latest) or missing from the mapping start
        at their end offset at first start.
        """
        saved = f"{checkpoint}/starting_offsets" if checkpoint else None
        resolved = saved_offsets(spark, saved) if saved else {}
        if not resolved:
            ends = {(r["topic"], r["partition"]): r["end_offset"] for r in self.end_offsets(spark, topics).collect()}
            for t in topics:
                given = {int(p): int(o) for p, o in dict(starting.get(t, {})).items()}
                for p in {p for (tt, p) in ends if tt == t} | set(given):
                    o = given.get(p, LATEST)
                    resolved[t, p] = ends.get((t, p), 0) if o == LATEST else o
            if saved:
                rows = spark.createDataFrame([(t, p, o) for (t, p), o in resolved.items()], STARTS)
                rows.coalesce(1).write.mode("overwrite").parquet(saved)
        starts = F.create_map(*[x for (t, p), o in resolved.items() for x in (F.lit(f"{t}\u0000{p}"), F.lit(o).cast("long"))])
        start = F.element_at(starts, F.concat_ws("\u0000", F.col("topic"), F.col("partition").cast("string")))
        # EARLIEST (-2) and unknown partitions read everything from the start.
        return start.isNull() | (start == EARLIEST) | (F.col("offset") >= start)

    # -- writing ---------------------------------------------------------
    def publish(self, df: DataFrame, topic: str | None = None, files: int | None = None,
                batch_id: int | None = None) -> None:
        """Append envelope rows (batch) to their topic folders.

        ``topic`` overrides the rows' topic.  ``files`` sets the number of
        files written per topic, cut into offset ranges so a file stream reads
        them in arrival order.  With ``batch_id`` the write replaces that
        batch's earlier attempt, which makes a replayed micro-batch safe.
        """
        rows = df
        if topic is not None:
            rows = rows.withColumn("topic", F.lit(topic))
        for c in ENVELOPE_COLUMNS:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(ENVELOPE[c].dataType))
        rows = rows.select(*ENVELOPE_COLUMNS)
        topics = [topic] if topic is not None else [r[0] for r in rows.select("topic").distinct().collect()]
        for t in topics:
            part = rows.where(F.col("topic") == t)
            if files:
                part = part.repartitionByRange(files, "partition", "offset").sortWithinPartitions("partition", "offset")
            target = self.topic_path(t)
            if batch_id is not None:
                part.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
            else:
                part.write.mode("append").parquet(target)

    def sink(self, df: DataFrame, topic: str, checkpoint: str):
        """A ``DataStreamWriter`` producing ``key``/``value`` rows to ``topic``.

        Partitions and offsets are a broker's to give and stay null.  Each micro-batch replaces its own earlier attempt, so a
        replay never doubles records.
        """
        transport = self

        def deliver(batch: DataFrame, batch_id: int) -> None:
            if batch.isEmpty():
                return
            rows = batch.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(topic).alias("topic"),
                F.current_timestamp().alias("timestamp"),
                F.lit(1).alias("timestampType"),
            )
            transport.publish(rows, topic=topic, batch_id=batch_id)

        return df.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)


def read_topic(spark: SparkSession, transport, topics, starting: str = "latest",
               group_id: str | None = None, checkpoint: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` and return an envelope stream."""
    return transport.stream(spark, topics, starting=starting, group_id=group_id,
                            checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger)


def committed_offsets(commits: DataFrame, group_id: str, topics) -> DataFrame:
    """Current commit per partition of ``topics`` for ``group_id``.

    A commit history holds several rows per group and partition; the one with
    the latest ``committed_at`` is current, and on a tie the larger
    ``until_offset``.  Returns ``(topic, partition, until_offset)``.
    """
    rows = commits.where((F.col("group_id") == group_id) & F.col("topic").isin(_as_list(topics)))
    return rows.groupBy("topic", "partition").agg(
        F.max_by("until_offset", F.struct("committed_at", "until_offset")).alias("until_offset"))


def resume_topic(spark: SparkSession, transport, topics, commits: DataFrame, group_id: str,
                 checkpoint: str | None = None, partitions: Mapping[str, int] | None = None) -> DataFrame:
    """A stream that resumes ``group_id`` at its committed offsets.

    Partitions without a commit start at the latest offset.  The starting
    positions are handed to the source like Kafka's ``startingOffsets``;
    automatic offset commits stay off, progress lives in the checkpoint.

    A broker refuses positions that leave out a partition.  ``partitions``
    gives each topic's number of them; without it, a topic has those up to the
    last one committed.
    """
    topics = _as_list(topics)
    starting: dict = {t: dict.fromkeys(range((partitions or {}).get(t, 0)), LATEST) for t in topics}
    for r in committed_offsets(commits, group_id, topics).collect():
        known = starting[r["topic"]]
        known.update({p: LATEST for p in range(r["partition"]) if p not in known} | {r["partition"]: r["until_offset"]})
    return transport.stream(spark, topics, starting=starting, checkpoint=checkpoint)
