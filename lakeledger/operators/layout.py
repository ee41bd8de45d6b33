"""Table layout jobs: compaction and multi-column (Z-order) clustering.

Compaction rewrites a partitioned table's many small files into few large
ones. It writes a *new* complete version beside the source (see
:class:`~lakeledger.streaming.snapshots.SnapshotStore`), so readers switch
from all old files to all new ones at once and a streaming sink that other
streams read is never touched. The ``rebalance`` hint lets adaptive
execution merge small partitions and split a hot day into several files of
the advisory size, so no single task writes a whole skewed partition.

Z-order clustering maps each clustering column to a bucket of its value
*rank* (bucket bounds from a sample of whole values, so skewed columns still
spread evenly), interleaves the buckets' bits into one key, range-partitions on
cells of that key into (at most) the requested number of files and sorts
within each file. An
equality filter on any one clustering column then touches few files by
their min/max statistics, where a sort on the first column alone only helps
filters on that column. A small manifest of per-file min/max values is
written beside the data so readers can skip whole files before opening them.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.streaming.snapshots import SnapshotStore

MANIFEST = "_file_stats"
FILE = "file"
SAMPLE_ROWS = 20_000


def compact_table(spark: SparkSession, source: str, dest: str, partition_by: tuple[str, ...],
                  version: int | None = None) -> str:
    """Writes the rows of the Parquet table at ``source`` as a new version of
    ``dest``, partitioned by ``partition_by`` in few large files; returns the
    version's folder."""
    df = spark.read.parquet(source)
    store = SnapshotStore(dest, df.schema)
    done = store._complete(spark)
    number = version if version is not None else (max(done) + 1 if done else 0)
    compacted = df.hint("rebalance", *partition_by)
    compacted.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        f"{dest}/v={number:08d}.{uuid.uuid4().hex[:8]}"
    )
    return store.latest(spark)


def files_per_partition(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Number of data files holding each value of a partition column."""
    return spark.read.parquet(path).groupBy(partition_col).agg(
        F.countDistinct(F.col("_metadata.file_path")).alias("files")
    )


def value_bounds(df: DataFrame, cols: list[str], buckets: int) -> list[list]:
    """For each column, values that cut its rows into about ``buckets`` equal parts.

    They are whole values from a sample of ``SAMPLE_ROWS`` rows (those with the
    smallest hashes), so any type that Spark can order works. Tasks leave out what
    a sample of twice the size would not hold before they sort.
    """
    hashed = df.select(*cols, F.xxhash64(*df.columns).alias("_h"))
    share = 2 * SAMPLE_ROWS / max(df.count(), 1)
    if share < 1:
        hashed = hashed.where(F.col("_h") < int(-(1 << 63) + share * (1 << 64)))
    rows = hashed.orderBy("_h").limit(SAMPLE_ROWS).collect()
    out = []
    for c in cols:
        values = sorted(r[c] for r in rows if r[c] is not None)
        cuts = (values[len(values) * i // buckets] for i in range(1, buckets)) if values else ()
        out.append(sorted(set(cuts)))
    return out


def rank_bucket(value: Column, bounds: list) -> Column:
    """How many of the sorted bounds are not above ``value`` (0..len(bounds)); NULL -> 0.

    Found by halving: 255 bounds take eight comparisons.
    """
    if not bounds:
        return F.lit(0)
    held = F.array(*map(F.lit, bounds))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(held, at + step - 1) <= value, step).otherwise(0))


def interleave(buckets: list[Column], bits: int) -> Column:
    """Morton (Z-order) code of the buckets: bit ``i`` of bucket ``j`` goes to
    position ``i * k + j``. The spread bits are looked up, so that each row's
    bucket is computed once and not for every bit."""
    k = len(buckets)
    terms = [
        F.get(F.array(*[F.lit(sum((n >> i & 1) << i * k + j for i in range(bits))).cast("long") for n in range(1 << bits)]), b)
        for j, b in enumerate(buckets)
    ]
    return reduce(lambda a, t: a.bitwiseOR(t), terms)


def zorder(df: DataFrame, cols: list[str], n_files: int, bits: int = 8, finer: int = 2) -> DataFrame:
    """``df`` range-partitioned into at most ``n_files`` along the Z-order of ``cols``.

    Files are cut at the edges of Z-order cells (the code's top
    ``log2(n_files) + finer`` bits) rather than at arbitrary code values, so a
    file never straddles two distant regions of the curve and its min/max
    stay tight on every column. Only a cell that holds more than a file's share of
    the rows is cut again, by its own values and then by a hash of the row, so that
    one frequent value gives files of like size. Empty cells leave fewer files.
    """
    buckets = [rank_bucket(F.col(c), b) for c, b in zip(cols, value_bounds(df, cols, 1 << bits))]
    z = df.withColumn("_z", interleave(buckets, bits))
    prefix = min(bits * len(cols), math.ceil(math.log2(max(n_files, 1))) + finer)
    cells = z.withColumn("_cell", F.shiftright(F.col("_z"), bits * len(cols) - prefix))
    sizes = {r[0]: r[1] for r in cells.groupBy("_cell").count().collect()}  # as many as the prefix tells apart
    busy = F.col("_cell").isin([c for c, n in sizes.items() if n * n_files > sum(sizes.values())])
    inside = [F.when(busy, x) for x in (F.col("_z"), *map(F.col, cols), F.xxhash64(*df.columns))]
    return (
        cells.repartitionByRange(n_files, "_cell", *inside)
        .sortWithinPartitions("_z")
        .drop("_z", "_cell")
    )


def write_clustered(df: DataFrame, path: str, cols: list[str], n_files: int) -> None:
    """Writes ``df`` Z-ordered on ``cols`` into ``n_files`` files at ``path``,
    then the per-file min/max manifest of the clustering columns."""
    zorder(df, cols, n_files).write.mode("errorifexists").parquet(path)
    write_manifest(df.sparkSession, path, cols)


def write_manifest(spark: SparkSession, path: str, cols: list[str]) -> None:
    data = spark.read.parquet(path)
    stats = data.groupBy(F.col("_metadata.file_path").alias(FILE)).agg(
        *[F.min(c).alias(f"{c}__min") for c in cols],
        *[F.max(c).alias(f"{c}__max") for c in cols],
        *[F.max(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols],
    )
    stats.write.mode("errorifexists").parquet(f"{path}/{MANIFEST}")


def candidate_files(spark: SparkSession, path: str, col: str, value) -> list[str]:
    """Files whose min/max for ``col`` may hold ``value`` (manifest lookup)."""
    m = spark.read.parquet(f"{path}/{MANIFEST}")
    v = F.lit(value)
    hit = (F.col(f"{col}__min") <= v) & (F.col(f"{col}__max") >= v)
    return sorted(r[FILE] for r in m.filter(hit).select(FILE).collect())


def read_matching(spark: SparkSession, path: str, col: str, value) -> DataFrame:
    """Rows with ``col == value``, reading only the files that may hold it."""
    files = candidate_files(spark, path, col, value)
    schema = spark.read.parquet(path).schema
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).filter(F.col(col) == F.lit(value))
