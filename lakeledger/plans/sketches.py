"""Approximate reports that stay cheap at any scale.

* distinct customers per branch and month use DataSketches HLL sketches
  (``hll_sketch_agg``), merged map-side, so no task ever holds the set of
  customer ids of a group. Small groups stay in the sketch's exact list and
  set modes; large ones have a relative error of about 0.8% at ``lg_k=14``
  (plain HLL++ registers can collide even on groups of a dozen ids);
* amount quantiles per product category use Greenwald-Khanna summaries
  (``percentile_approx``), which return values present in the group with a
  rank error of about ``1 / accuracy``, again merged map-side;
* heavy-hitter accounts come from a frequent-items sketch per month
  (``approx_top_k``), whose memory does not grow with the number of accounts
  and which holds every account with a share above about 0.1%. Only those
  candidates are then counted, so the shares are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.parse import month_start
from lakeledger.plans.gold import gold_from_silver
from lakeledger.plans.silver import Silver
from lakeledger.streaming.storage import stored

# log2 of the HLL sketch size: relative standard error ~ 1.04 / sqrt(2^lg_k).
DISTINCT_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Candidates taken from a month's sketch, and counters that the sketch keeps.
TOP_ITEMS, SKETCH_ITEMS = 200, 8192


def approx_distinct_customers_by_branch_month(spark: SparkSession, folder: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct active customers per branch and month."""
    g = gold_from_silver(Silver(spark, folder)).filter(F.col("customer_id").isNotNull())
    return g.groupBy("branch_name", month_start("transaction_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_est")
    )


def approx_amount_quantiles_by_category(
    spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Row count and approximate median, 95th and 99th percentile amounts per category."""
    g = gold_from_silver(Silver(spark, folder)).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    per = g.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "product_category",
        "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p95", "p99"))],
    )


def heavy_hitter_accounts(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Per month, accounts carrying at least ``min_share`` of the month's rows."""
    if min_share < 0.005:
        raise ValueError("the sketch holds accounts with a share of 0.5% or more for certain")
    fact = Silver(spark, folder).transactions.filter(F.col("account_id").isNotNull())
    fact = stored(fact.select(month_start("transaction_date").alias("month"), "account_id"), "month-accounts")
    frequent = fact.groupBy("month").agg(
        F.expr(f"approx_top_k(account_id, {TOP_ITEMS}, {SKETCH_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_total"))
    candidates = frequent.select("month", "_total", F.explode("_top.item").alias("account_id"))
    share = F.col("_n") / F.col("_total")
    return (fact.join(F.broadcast(candidates), ["month", "account_id"]).groupBy("month", "account_id", "_total")
            .agg(F.count(F.lit(1)).alias("_n")).filter(share >= F.lit(min_share))
            .select("month", "account_id", share.cast("double").alias("share_est")))
