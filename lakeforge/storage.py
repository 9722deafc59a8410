"""Where jobs keep their tables, and how a table is replaced safely.

Spark's plain Parquet tables cannot be updated in place, and overwriting a
path that the same plan reads destroys it. A :class:`VersionedTable` therefore
writes every new state into a fresh version folder and marks it committed
only after the write has succeeded; readers always take the newest committed
version. A job that dies midway leaves the previous version intact, and a
re-run writes a new version instead of touching the old one.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeforge.session import shared_root

COMMIT_MARKER = "_COMMITTED"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as Spark reports file paths."""
    fs, jpath = filesystem(spark, path)
    return str(fs.makeQualified(jpath).toUri().toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name and rename it, so that it is never seen half written.

    A file that is already there stays: these files mark finished work.
    """
    fs, jpath = filesystem(spark, path)
    partial = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{uuid.uuid4().hex}.partial")
    out = fs.create(partial, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not (fs.exists(jpath) or fs.rename(partial, jpath)):
        raise OSError(f"cannot write {path}")
    if fs.exists(partial):
        fs.delete(partial, False)


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def run_clock() -> _dt.datetime:
    """The run time as a wall-clock UTC timestamp, taken once per job."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class Workspace:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        base = root or f"{shared_root(spark)}/lakeforge"
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.root = f"{base}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> "VersionedTable":
        return VersionedTable(self.spark, self.path(name))


class VersionedTable:
    """A table stored as numbered, committed version folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"):
                    found.append(int(name[1:]))
        return sorted(found)

    def current_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def data_path(self, version: int | None = None) -> str:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return f"{self._version_dir(version)}/data"

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(f"no committed version of {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.data_path())

    def meta(self, version: int | None = None) -> dict:
        version = self.current_version() if version is None else version
        if version is None:
            return {}
        return json.loads(read_text_file(self.spark, f"{self._version_dir(version)}/{COMMIT_MARKER}") or "{}")

    def commit(self, df: DataFrame, meta: dict | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and mark it committed.

        ``df`` may read the current version: the new data goes to a new folder.
        """
        # Numbers already taken, committed or not: a failed attempt keeps its
        # folder and is simply never read.
        taken = [int(n[1:]) for n in list_children(self.spark, self.path) if n.startswith("v") and n[1:].isdigit()]
        version = max(taken, default=0) + 1
        target = self._version_dir(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target}/data")
        write_text_file(self.spark, f"{target}/{COMMIT_MARKER}", json.dumps(meta or {}))
        return version


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table and return it read back, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


#: Rows that one hash bucket of a table is meant to hold.
BUCKET_ROWS = 50_000


def bucket_count(spark: SparkSession, path: str, expected_rows: int | None = None) -> int:
    """Number of hash buckets of the table at ``path``: set when it is first opened, and kept with it."""
    kept = f"{path.rstrip('/')}/buckets"
    if not path_exists(spark, kept):
        write_text_file(spark, kept, str(64 if expected_rows is None else max(1, -(-expected_rows // BUCKET_ROWS))))
    return int(read_text_file(spark, kept))


class PartitionedTable:
    """A table split into partitions that are replaced independently.

    Each partition (identified by the value of ``key``, e.g. a month or a hash
    bucket) has its own committed versions. A micro-batch rewrites only the
    partitions it touches: their new rows are written in one Spark job, then
    each touched partition gets a commit marker pointing at its new data, and
    finally the batch itself is marked done. Readers take the latest committed
    version of every partition, so a failure midway leaves every partition at
    a consistent version and a replay of the batch converges to the same state.
    """

    KEY = "__part"

    def __init__(self, spark: SparkSession, path: str, key):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def _part_dir(self, part: str) -> str:
        return f"{self.path}/parts/{self.KEY}={part}"

    def committed(self) -> dict[str, dict]:
        """Latest record of every partition from a finished batch; an unfinished one is not seen in part."""
        done = {int(c) for c in list_children(self.spark, f"{self.path}/batches") if c.isdigit()}
        out = {}
        for child in list_children(self.spark, f"{self.path}/parts"):
            if not child.startswith(f"{self.KEY}="):
                continue
            part = child.split("=", 1)[1]
            versions = sorted(
                int(v[1:]) for v in list_children(self.spark, f"{self.path}/parts/{child}") if v.startswith("v") and v[1:].isdigit()
            )
            for version in reversed(versions):
                record = json.loads(read_text_file(self.spark, f"{self.path}/parts/{child}/v{version:08d}"))
                if record["epoch"] in done:
                    out[part] = record
                    break
        return out

    def batch_done(self, epoch: int) -> bool:
        return path_exists(self.spark, f"{self.path}/batches/{epoch:012d}")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Distinct partition values of ``df`` (bounded by the number of partitions)."""
        return sorted(str(r[0]) for r in df.select(self.key.alias(self.KEY)).distinct().collect())

    def read(self, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
        records = self.committed()
        paths = [r["data"] for p, r in records.items() if r.get("data") and (parts is None or p in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def last_batch(self) -> dict:
        """Record of the newest completed batch (``{}`` before the first)."""
        done = [c for c in list_children(self.spark, f"{self.path}/batches") if c.lstrip("-").isdigit()]
        if not done:
            return {}
        newest = max(done, key=int)
        return json.loads(read_text_file(self.spark, f"{self.path}/batches/{newest}"))

    def write(self, df: DataFrame, epoch: int, touched: list[str], meta: dict | None = None) -> None:
        """Replace the ``touched`` partitions with the rows of ``df`` (which must hold all their rows).

        Rows are brought together by partition first. Otherwise every task would write a file into each of them.
        """
        data_dir = f"{self.path}/data/{epoch:012d}-{uuid.uuid4().hex[:8]}"
        rows = df.withColumn(self.KEY, self.key.cast("string")).hint("rebalance", self.KEY)
        rows.write.partitionBy(self.KEY).parquet(data_dir)
        written = {c.split("=", 1)[1] for c in list_children(self.spark, data_dir) if c.startswith(f"{self.KEY}=")}
        for part in sorted(set(touched) | written):
            part_dir = self._part_dir(part)
            taken = [int(v[1:]) for v in list_children(self.spark, part_dir) if v.startswith("v") and v[1:].isdigit()]
            record = {"epoch": epoch, "data": f"{data_dir}/{self.KEY}={part}" if part in written else None}
            write_text_file(self.spark, f"{part_dir}/v{max(taken, default=0) + 1:08d}", json.dumps(record))
        record = {"epoch": epoch, "parts": sorted(set(touched) | written), **(meta or {})}
        write_text_file(self.spark, f"{self.path}/batches/{epoch:012d}", json.dumps(record))
