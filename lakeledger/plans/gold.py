"""The wide reporting table and the lookups it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import enrich
from lakeledger.operators.dedup import admitted_facts
from lakeledger.operators.upsert import current_row_versions, scd1_versions
from lakeledger.plans.silver import Silver, typed_feed
from lakeledger.spec import ACCOUNTS, BRANCHES, CUSTOMERS, DELIVERY, PRODUCTS, TRANSACTIONS, require_not_null


def gold_from_silver(silver: Silver, broadcast_lookups: bool | None = None, pairs: DataFrame | None = None) -> DataFrame:
    return enrich.gold_transactions(
        silver.transactions, silver.customers, silver.accounts, silver.branches, silver.products, broadcast_lookups, pairs
    )


def gold_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every admitted transaction with customer, account, branch and product
    attributes, against the silver tables after all deliveries."""
    return gold_from_silver(Silver(spark, folder))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension rows flagged exactly 'TRUE', repeats included."""
    return enrich.current_customers(Silver(spark, folder).customers)


def customer_accounts_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers flattened with their accounts, keyed by account."""
    s = Silver(spark, folder)
    return enrich.flatten_customer_accounts(enrich.current_customers(s.customers), s.accounts)


def customers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension sorted by customer id, for inspection."""
    return Silver(spark, folder).customers.orderBy("customer_id")


def gold_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table as the per-delivery incremental runs append it: each
    admitted fact row enriched with the dimensions as they stood after its
    delivery, never restated later. Computed in one pass from the feeds."""
    fact = admitted_facts(typed_feed(spark, folder, TRANSACTIONS), TRANSACTIONS)
    accounts = scd1_versions(typed_feed(spark, folder, ACCOUNTS), ACCOUNTS.key, ACCOUNTS.names)
    customers = current_row_versions(typed_feed(spark, folder, CUSTOMERS), CUSTOMERS.key, CUSTOMERS.names, CUSTOMERS.flag)
    branches = require_not_null(typed_feed(spark, folder, BRANCHES), BRANCHES.required)
    products = require_not_null(typed_feed(spark, folder, PRODUCTS), PRODUCTS.required)
    return enrich.gold_as_of(fact, accounts, customers, branches, products, DELIVERY)


def _row_fingerprints(df: DataFrame) -> DataFrame:
    """Per transaction: row count and an order-free hash of its rows."""
    # The hash skips NULLs, so each value is hashed beside whether it is one.
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))])
    return df.groupBy("transaction_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("fingerprint")
    )


def gold_restatement_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking day: transactions whose appended wide-table rows differ
    from a restatement against the dimensions after the last delivery.

    Appended rows keep the dimensions as they stood when the row was
    admitted; this measures how far the served table has drifted from the
    current dimensions. Each side is reduced to one fingerprint per
    transaction (row count and a sum of row hashes), so no rows are gathered.
    """
    appended = _row_fingerprints(gold_transactions_stream(spark, folder)).alias("a")
    restated = _row_fingerprints(gold_transactions(spark, folder)).alias("r")
    j = appended.join(restated, ["transaction_id", "transaction_date"], "full_outer")
    differs = ~F.col("a.rows").eqNullSafe(F.col("r.rows")) | ~F.col("a.fingerprint").eqNullSafe(F.col("r.fingerprint"))
    return j.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(differs, F.lit(1))).alias("drifted"),
        F.sum(F.coalesce(F.col("a.rows"), F.lit(0))).alias("appended_rows"),
        F.sum(F.coalesce(F.col("r.rows"), F.lit(0))).alias("restated_rows"),
    )
