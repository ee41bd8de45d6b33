"""Readers for landed feed tables.

A landed table holds one feed's rows as text, plus ``source_file`` and
``landed_at``. All files whose ``landed_at`` falls on one UTC date form a
*delivery*; deliveries are processed in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.parse import utc_date
from lakeledger.spec import DELIVERY, LANDED_AT, FeedSpec

ROW_TAG = "_row_tag"


def feed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(feed_path(folder, table))


def read_feed(spark: SparkSession, folder: str, spec: FeedSpec, tag: bool = False) -> DataFrame:
    """The landed rows of one feed with their delivery date.

    With ``tag=True`` each row also carries a stable identity (file and row
    position inside the Parquet file), used where one of several identical
    copies must be told apart from the others.
    """
    df = read_table(spark, folder, spec.source_table)
    if tag:
        df = df.withColumn(
            ROW_TAG, F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
        )
    return with_delivery(df)


def with_delivery(df: DataFrame) -> DataFrame:
    return df.withColumn(DELIVERY, utc_date(LANDED_AT))
