"""Export ``(shard, name, content)`` rows as tar.gz shards.

Rows are repartitioned by shard and sorted by name, so each task streams the
entries of its shards into one archive at a time: memory holds one entry,
never a whole shard.  An archive is written under a temporary name and
renamed into place only when complete, so readers never see a partial
shard.  The writer uses local file APIs: the target must be a file-system
path every worker can reach.
"""

from __future__ import annotations

import hashlib
import io
import os
import tarfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import local_path

MANIFEST_SCHEMA = "shard STRING, entry_name STRING, size BIGINT, content_md5 STRING, file STRING"


def safe_name(name: F.Column) -> F.Column:
    """True for relative names without a ``..`` segment."""
    return ~name.startswith("/") & ~name.rlike(r"(^|/)\.\.(/|$)") & (name != "")


def _writer(target: str):
    target = local_path(target)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(target, exist_ok=True)
        current, tar, tmp, final, manifest = None, None, None, None, []

        def finish():
            if tar is not None:
                tar.close()
                os.replace(tmp, final)

        for batch in batches:
            for shard, name, content in zip(batch["shard"], batch["entry_name"], batch["content"]):
                if shard != current:
                    finish()
                    current = shard
                    final = os.path.join(target, f"{shard}.tar.gz")
                    tmp = os.path.join(target, f".{shard}.{uuid.uuid4().hex}.tmp")
                    tar = tarfile.open(tmp, mode="w:gz")
                data = bytes(content) if content is not None else b""
                info = tarfile.TarInfo(name=name)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
                manifest.append((shard, name, len(data), hashlib.md5(data).hexdigest(), final))
        finish()
        yield pd.DataFrame(manifest, columns=["shard", "entry_name", "size", "content_md5", "file"])

    return write


def write_archives(entries: DataFrame, target: str, partitions: int | None = None):
    """Write ``(shard, entry_name, content)`` rows as ``<target>/<shard>.tar.gz``.

    Names must be relative without ``..``; others are rejected.  Returns
    ``(manifest, rejected)`` where the manifest lists what was written.
    """
    ok = safe_name(F.col("entry_name"))
    rejected = entries.where(~ok).select("shard", "entry_name")
    good = entries.where(ok).select("shard", "entry_name", "content")
    n = partitions or int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = good.repartition(n, "shard").sortWithinPartitions("shard", "entry_name")
    manifest = laid_out.mapInPandas(_writer(target), MANIFEST_SCHEMA)
    return manifest, rejected
