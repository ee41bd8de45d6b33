"""Reviews against money laundering: split-up sums, and customers that are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.plans.silver import Silver, typed_feed
from lakeledger.spec import CUSTOMERS
from lakeledger.streaming.storage import stored

THRESHOLD = 10_000
PERIOD_DAYS = 7
PHONE_DIGITS = 10


def split_sums(payments: DataFrame, threshold: float = THRESHOLD, days: int = PERIOD_DAYS) -> DataFrame:
    """Stretches in which a customer moves at least ``threshold`` within ``days`` days in smaller payments.

    ``payments`` holds ``customer_id, account_id, transaction_date, amount``. They are summed by
    customer and day first, so the windows see one row for each day however busy a customer is.
    Suspicious periods that share a day make one alert.
    """
    size = F.abs("amount")
    small = payments.where(F.col("customer_id").isNotNull() & (size < threshold)).withColumn("_size", size)
    daily = small.groupBy("customer_id", "transaction_date").agg(F.sum("_size").alias("_sum")).withColumn(
        "_day", F.unix_date("transaction_date"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    suspicious = F.sum("_sum").over(by_day.rangeBetween(1 - days, 0)) >= threshold
    before = F.max(F.when(F.col("_ends"), F.col("_day"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("_ends") & (before.isNull() | (F.col("_day") - before >= days))
    alert = F.sum(F.col("_begins").cast("int")).over(by_day)
    # A day belongs to the alert of any period that ends on it or within the days that follow.
    in_alert = F.min(F.when(F.col("_ends"), F.col("_alert"))).over(by_day.rangeBetween(0, days - 1))
    found = (daily.withColumn("_ends", suspicious).withColumn("_begins", begins).withColumn("_alert", alert)
             .withColumn("_alert", in_alert).where(F.col("_alert").isNotNull()).select("customer_id", "transaction_date", "_alert"))
    return small.join(found, ["customer_id", "transaction_date"]).groupBy("customer_id", "_alert").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("txn_count"), F.count_distinct("account_id").alias("accounts"),
        F.sum("_size").cast("decimal(28,2)").alias("total_amount")).drop("_alert")


def structuring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who stay below the reporting threshold with each payment but not with all of a week."""
    s = Silver(spark, folder)
    fact = s.transactions.select("account_id", "transaction_date", "amount")
    return split_sums(stored(fact.join(s.accounts.select("account_id", "customer_id"), "account_id"), "payments"))


def connected(uses: DataFrame, node: str, value: str) -> DataFrame:
    """``node, group_id``: the smallest node that each one reaches through shared values.

    Values hand on the smallest group among their nodes, nodes the smallest among their values; then
    each group takes over the group of its own smallest node, so that long chains close fast.
    """
    uses = uses.where(F.col(value).isNotNull()).select(node, value).distinct()
    shared = uses.groupBy(value).count().where("count > 1").select(value)
    links = stored(uses.join(shared, value), "shared-values")
    groups = stored(links.select(node, F.col(node).alias("group_id")).distinct(), "groups")
    before = None
    while (state := groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]) != before:
        before = state
        least = links.join(groups, node).groupBy(value).agg(F.min("group_id").alias("group_id"))
        near = stored(links.join(least, value).groupBy(node).agg(F.min("group_id").alias("group_id")), "groups")
        further = near.select(F.col(node).alias("_node"), F.col("group_id").alias("_further"))
        groups = stored(near.join(further, F.col("group_id") == F.col("_node"), "left").select(
            node, F.least("group_id", "_further").alias("group_id")), "groups")
    return groups


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that ever shared an email address or a phone number, directly or through others."""
    rows = typed_feed(spark, folder, CUSTOMERS).where("customer_id is not null").select("customer_id", "email", "phone")
    email, digits = F.lower(F.trim("email")), F.regexp_replace("phone", "[^0-9]", "")
    uses = rows.select("customer_id", F.explode(F.array(
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right(digits, F.lit(PHONE_DIGITS)))))).alias("value"))
    groups = connected(uses, "customer_id", "value")
    every = rows.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id"))
    sizes = every.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return every.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
