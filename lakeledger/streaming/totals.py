"""Per-day fact totals kept up to date as deliveries are admitted.

A run reads only the days of the fact that changed since the last one and replaces
their totals. Readers see the totals after a whole number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.spec import TRANSACTIONS
from lakeledger.streaming import deliveries
from lakeledger.streaming.silver import silver_table
from lakeledger.streaming.storage import Warehouse
from lakeledger.streaming.tables import PART, PartTable

TOTALS = "daily_fact_totals"
TOTALS_DDL = "transaction_date date, txn_count long, total_amount decimal(28,2)"


def totals_table(wh: Warehouse) -> PartTable:
    return PartTable(wh.table("gold", TOTALS), TOTALS_DDL)


def load_totals(spark: SparkSession, wh: Warehouse) -> None:
    table, fact = totals_table(wh), silver_table(wh, TRANSACTIONS)
    done, number = table.state(spark)["number"], fact.state(spark)["number"]
    if number <= done:
        return
    changed = fact.read(spark, after=done).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    before = table.read(spark).join(changed.select("transaction_date"), "transaction_date", "left_anti")
    table.commit(spark, number, table.write(before.unionByName(changed).withColumn(PART, F.lit("all"))))


def daily_totals_query(spark: SparkSession, wh: Warehouse) -> StreamingQuery:
    return deliveries.follow(spark, wh, "gold", TOTALS, lambda: load_totals(spark, wh))


def read_totals(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return totals_table(wh).read(spark)
