"""Session helpers: table loading and per-run working folders.

Jobs that write (sinks, checkpoints, stored indexes) place their output in a
fresh folder under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  A local session without that setting gets
a private temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern for streaming a table, whether it is one Parquet file or a folder of them."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; only a local session without one gets a
    private temporary folder.  On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job: ``<shared>/sluice/<name>-<id>``."""
    return f"{shared_root(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The path for Python file APIs: a ``file:`` scheme is dropped.

    Python-side writers (per-record callbacks, archive shards, saved start
    offsets) need a file-system path that every worker can reach.
    """
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def unique_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def local_session(app: str = "sluice", cores: int = 8) -> SparkSession:
    """A local session configured like the tests and benchmarks use."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
