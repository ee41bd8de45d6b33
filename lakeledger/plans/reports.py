"""Reports over the wide table and the silver tables.

Every report is a grouped aggregation that Spark combines map-side before
its shuffle, so hot keys (one corporate account carries a large share of the
fact) are reduced per task before they move. Windows only ever run over
already-aggregated rows whose count per window partition is bounded by days,
branches or accounts-per-month limits, never over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.parse import month_start, normalised, reads_true
from lakeledger.operators import enrich
from lakeledger.plans.gold import gold_from_silver
from lakeledger.plans.silver import Silver

MONEY_SUM = "decimal(28,2)"


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold_from_silver(Silver(spark, folder))


def _with_month(df: DataFrame, source: str = "transaction_date") -> DataFrame:
    return df.withColumn("month", month_start(source))


def _sum_money(c) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


# --- wide-table reports ------------------------------------------------------


def daily_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per booking day and branch."""
    return _gold(spark, folder).groupBy("transaction_date", "branch_name").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money("amount").alias("total_amount")
    )


def monthly_region_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end totals per region and product category."""
    return _with_month(_gold(spark, folder)).groupBy("month", "region", "product_category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money("amount").alias("total_amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


def channel_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of the month's rows, with its money."""
    per = _with_month(_gold(spark, folder)).groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money("amount").alias("total_amount")
    )
    month_total = F.sum("txn_count").over(Window.partitionBy("month"))
    return per.withColumn("share", (F.col("txn_count") / month_total).cast("double"))


def transaction_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per normalised transaction type per month; refunds stay negative."""
    g = _with_month(_gold(spark, folder)).withColumn("transaction_type", normalised("transaction_type"))
    return g.groupBy("month", "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and month: rows and debit, credit and other money."""
    g = _with_month(_gold(spark, folder).filter(F.col("customer_id").isNotNull()))
    t = normalised("transaction_type")
    zero = F.lit(0).cast(MONEY_SUM)

    def part(cond):
        return F.coalesce(_sum_money(F.when(cond, F.col("amount"))), zero)

    other = ~F.coalesce(t.isin("DEBIT", "CREDIT"), F.lit(False))
    return g.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        part(t == "DEBIT").alias("debit_amount"),
        part(t == "CREDIT").alias("credit_amount"),
        part(other).alias("other_amount"),
    )


def high_risk_exposure_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Money moved by high-risk customers per country and month."""
    g = _with_month(_gold(spark, folder)).filter(normalised("risk_rating") == "HIGH")
    return g.groupBy("country", "month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money("amount").alias("total_amount"),
    )


def large_transaction_report(spark: SparkSession, folder: str, threshold: str = "10000.00") -> DataFrame:
    """Wide-table rows whose absolute amount is at least ``threshold``."""
    return _gold(spark, folder).filter(F.abs("amount") >= F.lit(threshold).cast("decimal(18,2)"))


def branch_rank_within_region(spark: SparkSession, folder: str) -> DataFrame:
    """Branches ranked within month and region by absolute money moved."""
    g = _with_month(_gold(spark, folder)).filter(F.col("branch_name").isNotNull())
    per = g.groupBy("month", "region", "branch_name").agg(_sum_money(F.abs("amount")).alias("abs_amount"))
    w = Window.partitionBy("month", "region").orderBy(F.col("abs_amount").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(w)).select("month", "region", "branch_name", "abs_amount", "rank")


def region_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily money per region against the region's previous booked day."""
    per = _gold(spark, folder).groupBy("region", "transaction_date").agg(_sum_money("amount").alias("total_amount"))
    prev = F.lag("total_amount").over(Window.partitionBy("region").orderBy("transaction_date"))
    return per.withColumn("prev_amount", prev).withColumn(
        "change", (F.col("total_amount") - F.col("prev_amount")).cast(MONEY_SUM)
    )


def rolling_7day_channel_volume(
    spark: SparkSession, folder: str, start: str = "2024-01-01", end: str = "2024-03-31", days: int = 7
) -> DataFrame:
    """Rows and money per channel over the ``days`` days ending on each date
    of the report period; 0 and 0.00 where a channel had no rows.

    Each channel-day total is spread to the window ends it belongs to, so no
    row is compared with every date; the calendar is generated per channel.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    daily = _gold(spark, folder).groupBy("channel", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    spread = daily.withColumn(
        "window_end", F.explode(F.sequence(F.col("transaction_date"), F.date_add("transaction_date", days - 1)))
    ).filter(F.col("window_end").between(lo, hi))
    sums = spread.groupBy("channel", "window_end").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    calendar = daily.select("channel").distinct().withColumn("window_end", F.explode(F.sequence(lo, hi)))
    joined = calendar.join(
        sums.withColumnRenamed("channel", "_ch").withColumnRenamed("window_end", "_we"),
        calendar["channel"].eqNullSafe(F.col("_ch")) & (calendar["window_end"] == F.col("_we")),
        "left",
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select(
        "channel",
        "window_end",
        n.alias("txn_count"),
        F.when(n == 0, F.lit(0).cast(MONEY_SUM)).otherwise(F.col("s").cast(MONEY_SUM)).alias("total_amount"),
    )


def customer_first_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last booking day, active days and distinct transactions per customer."""
    g = _gold(spark, folder).filter(F.col("customer_id").isNotNull())
    return g.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.countDistinct("transaction_date").alias("active_days"),
        F.countDistinct("transaction_id").alias("txn_ids"),
    )


def product_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product category's share of absolute money within month and region."""
    per = _with_month(_gold(spark, folder)).groupBy("month", "region", "product_category").agg(
        _sum_money(F.abs("amount")).alias("abs_amount")
    )
    total = F.sum("abs_amount").over(Window.partitionBy("month", "region"))
    share = F.when(total != 0, (F.col("abs_amount").cast("double") / total.cast("double")))
    return per.withColumn("share", share)


# --- silver reports ------------------------------------------------------------


def top_accounts_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts moving the most absolute money each month.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each month's final sort sees only ``k`` rows per map task.
    """
    fact = _with_month(Silver(spark, folder).transactions.filter(F.col("account_id").isNotNull()))
    per = fact.groupBy("month", "account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money(F.abs("amount")).alias("abs_amount")
    )
    w = Window.partitionBy("month").orderBy(F.col("abs_amount").desc_nulls_last(), F.col("account_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "account_id", "txn_count", "abs_amount")


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Open accounts with no admitted transaction in the whole period."""
    s = Silver(spark, folder)
    used = s.transactions.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    return (
        s.accounts.filter(F.col("status") == "OPEN")
        .join(used, "account_id", "left_anti")
        .select("account_id", "customer_id", "account_type", "open_date")
    )


def account_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by type, currency and status as stored."""
    return Silver(spark, folder).accounts.groupBy("account_type", "currency", "status").agg(
        F.count(F.lit(1)).alias("accounts")
    )


def new_accounts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts opened per month, type and currency."""
    a = Silver(spark, folder).accounts.filter(F.col("open_date").isNotNull())
    return _with_month(a, "open_date").groupBy("month", "account_type", "currency").agg(
        F.count(F.lit(1)).alias("accounts")
    )


def customer_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers by country and risk rating."""
    cur = enrich.current_customers(Silver(spark, folder).customers)
    return cur.groupBy("country", "risk_rating").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


def retired_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers none of whose rows reads as current, with their latest end date."""
    c = Silver(spark, folder).customers
    per = c.groupBy("customer_id").agg(
        F.max(reads_true("is_current")).alias("_any"),
        F.count(F.lit(1)).alias("rows"),
        F.max("effective_end_date").alias("last_end"),
    )
    return per.filter(~F.col("_any")).select("customer_id", "rows", "last_end")


def running_account_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Money per account and day with its running total."""
    fact = Silver(spark, folder).transactions.filter(F.col("account_id").isNotNull())
    per = fact.groupBy("account_id", "transaction_date").agg(
        _sum_money(F.coalesce(F.col("amount"), F.lit(0))).alias("day_amount")
    )
    w = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_amount", F.sum("day_amount").over(w).cast(MONEY_SUM))


def hot_account_daily_profile(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Daily activity by normalised type of accounts holding at least
    ``min_share`` of all fact rows with an account."""
    fact = Silver(spark, folder).fact_once().transactions.filter(F.col("account_id").isNotNull())
    total = fact.select(F.count(F.lit(1))).scalar()
    busy = fact.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= F.lit(min_share) * total
    )
    rows = fact.join(busy.select("account_id"), "account_id", "left_semi")
    return rows.groupBy("account_id", "transaction_date", normalised("transaction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money("amount").alias("total_amount")
    )


def streaming_daily_totals_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day rows and money of the fact after every delivery."""
    return Silver(spark, folder).transactions.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money("amount").alias("total_amount")
    )

