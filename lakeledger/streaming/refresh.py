"""One incremental refresh of the warehouse: landing -> raw -> silver -> gold.

Each layer starts its queries together (they run concurrently on the
cluster), waits for every one of them, and raises the first failure, so the
next layer never starts on a partial input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.spec import BANKING, DELIVERY, TRANSACTIONS, FeedSpec
from lakeledger.streaming import bronze, deliveries, gold, silver, validation
from lakeledger.streaming.storage import Warehouse


@dataclass
class RunReport:
    """What one refresh did: micro-batches per query and late rows dropped."""

    batches: dict[str, int] = field(default_factory=dict)
    late_dropped: int = 0


def await_all(queries: list[StreamingQuery], report: RunReport | None = None) -> None:
    """Waits for every query and raises the first failure after all end."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as e:  # a failed query raises here; keep waiting for the rest
            errors.append(e)
        if report is not None:
            report.batches[q.name] = len(q.recentProgress)
    if errors:
        raise errors[0]


def ingest(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...] = BANKING, validate: bool = False) -> None:
    """Reads every newly landed file of each feed into its raw table and numbers the new deliveries.

    With ``validate`` the records of every landed file are counted first; if the raw tables hold
    more or fewer, the run ends with an error that names the file and no load will see the new rows.
    """
    await_all([bronze.feed_stream(spark, wh, s) for s in specs])
    if validate:
        validation.require_valid(validation.file_report(spark, wh, specs))
    deliveries.announce(spark, wh, specs)


def load_silver(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...] = BANKING, on_error: str = "null") -> RunReport:
    """Runs every silver load to completion."""
    report, log = RunReport(), silver.load_log(wh)
    before = log.state(spark)["number"]
    await_all([silver.start_load(spark, wh, s, on_error) for s in specs], report)
    if log.state(spark)["number"] > before:
        report.late_dropped = log.read(spark, after=before).where(F.col(DELIVERY) > before).agg(F.sum("late")).first()[0]
    return report


def load_gold(spark: SparkSession, wh: Warehouse) -> None:
    await_all([gold.gold_query(spark, wh)])


def refresh(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...] = BANKING, on_error: str = "null",
            validate: bool = False) -> RunReport:
    """One run: raw ingest, the silver loads, then the wide table.

    ``specs`` may name only the feeds that received files (the others have
    nothing to do); the wide table is appended whenever the fact is loaded.
    """
    ingest(spark, wh, specs, validate)
    report = load_silver(spark, wh, specs, on_error)
    if TRANSACTIONS in specs:
        load_gold(spark, wh)
    return report
