import datetime as dt
import hashlib
import io
import tarfile
from sluice.streaming.archive_sink import write_archives


def _tgz(entries, truncate=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("./dir")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, data in entries:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    raw = buf.getvalue()
    return raw[: len(raw) // 2] if truncate else raw


def _landed(spark, files):
    now = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in files],
                                 "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY")


def test_unsafe_names_are_rejected(spark, tmp_path):
    rows = spark.createDataFrame([("d", "ok/x", bytearray(b"1")), ("d", "/abs", bytearray(b"2")),
                                  ("d", "a/../b", bytearray(b"3"))], "shard STRING, entry_name STRING, content BINARY")
    manifest, rejected = write_archives(rows, str(tmp_path / "out"))
    assert [r["entry_name"] for r in manifest.collect()] == ["ok/x"]
    assert sorted(r["entry_name"] for r in rejected.collect()) == ["/abs", "a/../b"]
