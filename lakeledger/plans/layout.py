"""Layout-aware reads of the fact and the wide table.

* The fact is stored partitioned by booking day, so a date-range read lists
  and opens only the day folders in range (``PartitionFilters`` in the plan).
* The wide table is stored Z-ordered on its common filter columns with a
  per-file min/max manifest, so a point lookup on any of them opens only the
  files whose range may hold the value.

Tables are written under the session's checkpoint folder (a fresh folder per
run); production jobs pass their own table paths to the operators.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import layout
from lakeledger.plans.gold import gold_from_silver
from lakeledger.plans.silver import Silver
from lakeledger.spec import TRANSACTIONS
from lakeledger.streaming.storage import new_run_folder, stored

CLUSTER_COLUMNS = ("branch_name", "transaction_date", "customer_id")
ROWS_PER_FILE = 500_000


def write_fact(spark: SparkSession, folder: str, path: str) -> None:
    """Writes the fact partitioned by booking day; busy days are split over several files."""
    fact = Silver(spark, folder).transactions
    fact.hint("rebalance", *TRANSACTIONS.partition_by).write.partitionBy(*TRANSACTIONS.partition_by).parquet(path)


def date_range_scan(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Fact rows booked from ``start`` to ``end`` inclusive; only the day
    partitions in range are listed and read."""
    day = F.col("transaction_date")
    return spark.read.parquet(path).filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        *TRANSACTIONS.names
    )


def fact_date_range_scan(spark: SparkSession, folder: str, start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    """Fact rows booked in a date range, read from the day-partitioned fact."""
    path = f"{new_run_folder(spark, 'fact')}/{TRANSACTIONS.silver_table}"
    write_fact(spark, folder, path)
    return date_range_scan(spark, path, start, end)


def file_count_for(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """A file count giving files of about ``rows_per_file`` rows (at least 8)."""
    return max(8, math.ceil(df.count() / rows_per_file))


def write_clustered_gold(spark: SparkSession, folder: str, cols: tuple[str, ...] = CLUSTER_COLUMNS,
                         n_files: int | None = None) -> str:
    """Writes the wide table Z-ordered on ``cols``; returns its path."""
    gold = stored(gold_from_silver(Silver(spark, folder)), "gold")
    path = f"{new_run_folder(spark, 'gold-clustered')}/agg_transaction_gold"
    layout.write_clustered(gold, path, list(cols), n_files or file_count_for(gold))
    return path


def gold_zorder_layout(spark: SparkSession, folder: str, cols: tuple[str, ...] = CLUSTER_COLUMNS,
                       n_files: int | None = None) -> DataFrame:
    """The wide table rewritten Z-ordered on ``cols`` (same rows)."""
    return spark.read.parquet(write_clustered_gold(spark, folder, cols, n_files))


def customer_transaction_lookup(spark: SparkSession, folder: str, customer_id: int | None = None,
                                path: str | None = None) -> DataFrame:
    """Every wide-table row of one customer, read from the clustered wide
    table opening only files whose statistics may hold the id.

    ``path`` names a clustered wide table that exists already; without it one is
    written first. Without ``customer_id`` the customer with the most rows is used.
    """
    path = path or write_clustered_gold(spark, folder)
    if customer_id is None:
        top = (
            spark.read.parquet(path)
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.max_by("customer_id", F.struct("n", "customer_id")).alias("c"))
            .first()
        )
        customer_id = top["c"] if top else None
    if customer_id is None:
        return spark.read.parquet(path).limit(0)
    return layout.read_matching(spark, path, "customer_id", customer_id)
