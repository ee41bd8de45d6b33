"""Raw (bronze) ingest: landing CSV files into raw text tables.

Each feed is a growing folder of headed CSV files. One Structured Streaming
query per feed discovers files no earlier run has read (a ``binaryFile``
stream of paths only; file contents are never loaded by it) and hands each
micro-batch of paths to :func:`ingest_files`, which:

1. pins the feed's schema on its first run: the header of the files of that
   first run, every column as text, stored as JSON beside the checkpoints
   and reused unchanged by every later run;
2. reads the batch's files grouped by header, so columns bind by *name*
   (Spark's CSV reader binds by position, which would silently swap
   reordered columns) and values stay exactly as written;
3. keeps every line as one row: pinned columns present in the file are
   copied, missing ones are NULL, and non-empty values of columns the
   schema lacks, or a ragged line's text, go to ``_rescued_data`` as JSON;
4. writes the rows, those of each delivery apart, beside the raw table and moves the
   finished folder into it as ``batch=<id>``. A batch that is there already is skipped, so a replay
   after a failure never duplicates a line, wherever the failure struck, and
   never rewrites files downstream streams read. (An object store without a
   one-step rename needs a committer that provides it.)

Only file paths and headers (metadata) are collected to the driver.
"""

from __future__ import annotations

import csv
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lakeledger.spec import FeedSpec
from lakeledger.streaming import storage
from lakeledger.streaming.storage import Warehouse

RESCUED = "_rescued_data"
CORRUPT = "_corrupt_record"
SOURCE = "_source_file"
#: Day on which a file landed: the one in its path (``yyyy/MM/dd``), else that of its last change.
LANDED_ON = "landed_on"
#: Files whose first lines are fetched at the same time.
HEADERS_AT_ONCE = 16
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def load_pinned(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> list[str] | None:
    text = storage.read_text(spark, wh.schema_file(spec))
    if text is None:
        return None
    return [f["name"] for f in json.loads(text)["fields"]]


def pin_schema(spark: SparkSession, wh: Warehouse, spec: FeedSpec, headers: list[list[str]]) -> list[str]:
    """Stores the union of ``headers`` (first-seen order) as the feed's
    schema unless one is stored already; returns the stored schema."""
    pinned = load_pinned(spark, wh, spec)
    if pinned is not None:
        return pinned
    cols: list[str] = []
    for h in headers:
        cols.extend(c for c in h if c not in cols)
    schema = StructType([StructField(c, StringType()) for c in cols])
    storage.write_text(spark, wh.schema_file(spec), schema.json())
    return load_pinned(spark, wh, spec)


def raw_schema(pinned: list[str]) -> StructType:
    return StructType(
        [StructField(c, StringType()) for c in pinned]
        + [StructField(RESCUED, StringType()), StructField(SOURCE, StringType())]
    )


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """First line of each file, split into column names by the rules of CSV. No more of a file is read; empty ones are left out."""
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        lines = dict(zip(paths, pool.map(lambda p: storage.first_line(spark, p), paths)))
    return {p: [c.strip() for c in next(csv.reader([line.lstrip("\ufeff")]), [])] for p, line in lines.items() if line is not None}


def day_in_path(path: Column) -> Column:
    """The day that a file's folders ``yyyy/MM/dd`` name, else NULL.

    It is worked out for every line, so it does without regular expressions and date patterns.
    """
    last = F.substring_index(path, "/", -4)
    part = lambda start, length: F.substring(last, start, length)
    # A cast to date also takes days of one digit before a space or a T.
    named = (part(5, 1) == "/") & (part(8, 1) == "/") & (part(11, 1) == "/") & part(10, 1).between("0", "9")
    return F.when(named, F.concat(part(1, 4), F.lit("-"), part(6, 2), F.lit("-"), part(9, 2)).try_cast("date"))


def read_with_header(spark: SparkSession, files: list[str], header: list[str], pinned: list[str]) -> DataFrame:
    """Rows of CSV files sharing ``header``, bound by name to ``pinned``."""
    schema = StructType([StructField(c, StringType()) for c in header] + [StructField(CORRUPT, StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .option("multiLine", True)
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(files)
    )
    extras = [F.col(c) for c in header if c not in pinned] + [F.col(CORRUPT)]
    return df.select(
        *[(F.col(c) if c in header else F.lit(None).cast("string")).alias(c) for c in pinned],
        # Few lines have anything to rescue; JSON is made for those alone.
        F.when(F.coalesce(*extras, F.lit(None)).isNotNull(), F.to_json(F.struct(*extras))).alias(RESCUED),
        F.col("_metadata.file_path").alias(SOURCE),
        F.coalesce(day_in_path(F.col("_metadata.file_path")), F.to_date("_metadata.file_modification_time")).alias(LANDED_ON),
    )


def ingest_files(spark: SparkSession, wh: Warehouse, spec: FeedSpec, paths: list[str], batch_id: int) -> None:
    """Writes the lines of ``paths`` into the raw table as batch ``batch_id``."""
    out = f"{wh.raw(spec)}/batch={batch_id}"
    if not paths or storage.exists(spark, out):
        return
    headers = file_headers(spark, paths)
    ordered = [headers[p] for p in sorted(headers)]
    pinned = pin_schema(spark, wh, spec, ordered)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, h in headers.items():
        groups.setdefault(tuple(h), []).append(path)
    parts = [read_with_header(spark, files, list(h), pinned) for h, files in groups.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    attempt = f"{wh.root}/unfinished/{spec.raw_table}-{batch_id}-{uuid.uuid4().hex}"
    rows.write.partitionBy(LANDED_ON).parquet(attempt)
    storage.rename(spark, attempt, out)


def feed_stream(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> StreamingQuery:
    """Starts the incremental ingest of one feed; it stops when every landed
    file has been read (run it again after new files land)."""
    paths = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(storage.ensure_dir(spark, wh.landing_dir(spec)))
        .select("path")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        ingest_files(session, wh, spec, [r["path"] for r in df.collect()], batch_id)

    return (
        paths.writeStream.foreachBatch(batch)
        .option("checkpointLocation", wh.checkpoint("bronze", spec.feed))
        .trigger(availableNow=True)
        .queryName(f"bronze_{spec.feed}")
        .start()
    )


def read_raw(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> DataFrame:
    """The raw table of a feed as a batch DataFrame (empty before its first run)."""
    pinned = load_pinned(spark, wh, spec)
    if pinned is None:
        return spark.createDataFrame([], raw_schema([c.name for c in spec.columns]))
    if not storage.exists(spark, wh.raw(spec)):
        return spark.createDataFrame([], raw_schema(pinned))
    return spark.read.schema(raw_schema(pinned)).parquet(wh.raw(spec))


def ingest_report(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...]) -> DataFrame:
    """Per feed: files read and raw rows written so far."""
    parts = [
        read_raw(spark, wh, s).agg(
            F.countDistinct(SOURCE).alias("files"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(s.feed).alias("feed"), "files", "rows")
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pinned_schema_report(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...]) -> DataFrame:
    """One row per feed and pinned column: position, name and type."""
    rows = []
    for s in specs:
        for i, c in enumerate(load_pinned(spark, wh, s) or [], start=1):
            rows.append((s.feed, i, c, "string"))
    return spark.createDataFrame(rows, "feed string, position int, column_name string, data_type string")
