"""Audits of how deliveries land, load and change what was booked before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.operators.dedup import LATE, with_status
from lakeledger.plans.silver import silver_accounts, silver_transactions, typed_feed
from lakeledger.sources.feeds import read_feed
from lakeledger.spec import BANKING, CUSTOMERS, DELIVERY, TRANSACTIONS, require_not_null, unreadable
from lakeledger.streaming.storage import stored


def landing_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, how many days after booking its transactions landed, and
    the share that the watermark drops: the figures for choosing the delay."""
    typed = typed_feed(spark, folder, TRANSACTIONS).select(TRANSACTIONS.key, TRANSACTIONS.event_time, DELIVERY)
    valid = require_not_null(with_status(typed, TRANSACTIONS), TRANSACTIONS.required)
    lags = valid.groupBy(DELIVERY, F.date_diff(DELIVERY, TRANSACTIONS.event_time).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(F.coalesce(F.col("status") == LATE, F.lit(False))).alias("late"))
    delivery = Window.partitionBy(DELIVERY)
    every = F.sum("row_count").over(delivery)
    return lags.select(
        DELIVERY, "lag_days", "row_count", (F.col("row_count") / every).alias("share"), "late",
        (F.sum(F.when(F.col("late"), F.col("row_count")).otherwise(0)).over(delivery) / every).alias("late_share"))


def month_end_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that bring the booked fact to the latest amounts sent: late
    transactions it never took, and corrected amounts it ignored."""
    key = TRANSACTIONS.key
    valid = require_not_null(typed_feed(spark, folder, TRANSACTIONS), TRANSACTIONS.required)
    sent = valid.groupBy(key).agg(
        F.max(F.when(F.col("amount").isNotNull(), F.struct(DELIVERY, "amount")))["amount"].alias("latest_amount"),
        F.min("transaction_date").alias("first_date")).filter(F.col("latest_amount").isNotNull())
    fact = silver_transactions(spark, folder).select(
        key, "transaction_date", F.col("amount").alias("booked_amount"), F.lit(True).alias("booked"))
    open_ = sent.join(fact, key, "left").filter(
        F.col("booked").isNull() | ~F.col("latest_amount").eqNullSafe(F.col("booked_amount")))
    return stored(open_.select(
        key, F.coalesce("transaction_date", "first_date").alias("transaction_date"),
        F.when(F.col("booked").isNull(), "late").otherwise("corrected").alias("reason"), "booked_amount", "latest_amount",
        (F.col("latest_amount") - F.coalesce("booked_amount", F.lit(0).cast("decimal(18,2)"))).alias("adjustment")),
        "month-end-adjustments")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer with the deliveries it was valid between."""
    key, others = CUSTOMERS.key, [c for c in CUSTOMERS.names if c != CUSTOMERS.key]
    states = typed_feed(spark, folder, CUSTOMERS).filter(F.col(key).isNotNull()).groupBy(key, DELIVERY).agg(
        F.max(F.struct(*others)).alias("state"))
    by_customer = Window.partitionBy(key).orderBy(DELIVERY)
    first = F.row_number().over(by_customer) == 1
    begun = states.withColumn("begins", first | ~F.col("state").eqNullSafe(F.lag("state").over(by_customer))).filter("begins")
    return begun.select(
        key, "state.*", F.row_number().over(by_customer).alias("version"), F.col(DELIVERY).alias("valid_from"),
        F.lead(DELIVERY).over(by_customer).alias("valid_to"))


def risk_at_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its customer's risk rating as known on the booking
    day, beside the latest one.

    Versions of a customer are gathered into one short array (one entry for each
    change), so a busy customer's transactions are never multiplied.
    """
    owners = silver_accounts(spark, folder).select("account_id", "customer_id")
    ratings = customer_history(spark, folder).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "risk_rating"))).alias("versions"))
    owned = owners.join(ratings, "customer_id", "left").filter(F.col("account_id").isNotNull())
    fact = silver_transactions(spark, folder).select("transaction_id", "transaction_date", "amount", "account_id")
    known = F.filter("versions", lambda v: v["valid_from"] <= F.col("transaction_date"))
    rating = lambda versions: F.try_element_at(versions, F.lit(-1))["risk_rating"]
    return fact.join(owned, "account_id", "left").select(
        "transaction_id", "transaction_date", "amount", "customer_id",
        rating(known).alias("risk_at_booking"), rating(F.col("versions")).alias("risk_latest"))


def strict_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that a strict load would refuse, by the columns whose text it
    could not read."""

    def failing(spec) -> DataFrame:
        wrong = [F.when(unreadable(c), F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("value")))
                 for c in spec.columns if c.kind != "text"]
        return read_feed(spark, folder, spec).select(
            F.lit(spec.feed).alias("feed"), DELIVERY, F.inline(F.array_compact(F.array(*wrong))))

    return reduce(DataFrame.unionByName, map(failing, BANKING)).groupBy("feed", DELIVERY, "column_name").agg(
        F.count(F.lit(1)).alias("failed_rows"), F.count_distinct("value").alias("distinct_values"))
