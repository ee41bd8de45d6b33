"""Small file-system helpers over Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores, plus the warehouse layout."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeledger.spec import FeedSpec

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Creates ``path`` (and parents) if absent; returns it."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
    return path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (one listing call)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in found) if found is not None else []


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Creates ``path`` holding ``text``, through a temporary name and a
    rename, so readers never see a partial file. An existing file is kept and
    False returned: the first writer wins."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, p))


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without its end; None if the file is empty."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own (and the
    setting, so later calls agree); a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the cluster's checkpoints")
    root = os.path.join(tempfile.mkdtemp(prefix="lakeledger-"), "checkpoints")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/lakeledger/{name}-{uuid.uuid4().hex[:12]}"


def rename(spark: SparkSession, path: str, to: str) -> bool:
    """Moves a folder in one step; False if ``to`` exists already."""
    fs, p = _fs(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
    if fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    return bool(fs.rename(p, target))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as listings write it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def remove_made(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the caller wrote itself in this run."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def has_files(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.listFiles(p, True).hasNext())


def data_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, from file metadata."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under :func:`work_root` and read back, so
    that several readers, or a lost executor, do not run its plan again."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """Where one warehouse keeps its layers and its progress.

    ``root`` holds the tables; ``state`` holds checkpoints and pinned schemas
    and is kept apart from the data; ``landing`` is where feeds drop files,
    one sub-folder per feed.
    """

    root: str
    state: str
    landing: str

    @classmethod
    def under(cls, base: str, landing: str | None = None) -> "Warehouse":
        base = base.rstrip("/")
        return cls(root=f"{base}/tables", state=f"{base}/state", landing=landing or f"{base}/landing")

    def landing_dir(self, spec: FeedSpec) -> str:
        return f"{self.landing}/{spec.feed}"

    def raw(self, spec: FeedSpec) -> str:
        return f"{self.root}/raw/{spec.raw_table}"

    def silver(self, spec: FeedSpec) -> str:
        return f"{self.root}/silver/{spec.silver_table}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/agg_transaction_gold"

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.state}/checkpoints/{layer}/{name}"

    def schema_file(self, spec: FeedSpec) -> str:
        return f"{self.state}/schemas/{spec.feed}.json"
