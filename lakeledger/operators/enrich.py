"""Joins that build the wide reporting table.

The fact is joined to three lookups, all left outer so a miss keeps the fact
row with NULL attributes and NULL keys never match:

* current customers flattened with their accounts (keyed by ``account_id``),
  which grows with the business and is joined by a shuffle on
  ``account_id``; adaptive execution splits a hot account's partition;
* branches and products, small reference lists, broadcast to every task so
  the fact is never shuffled for them. The broadcast is applied only after
  checking the lookup's size in bytes; past the limit the join falls back to a
  regular shuffle join instead of risking executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.spec import GOLD_COLUMNS
from lakeledger.streaming import storage

# Largest lookup, by the size of its files, that is broadcast to the fact's tasks.
BROADCAST_BYTES = 64 * 1024 * 1024


def current_customers(customers: DataFrame, flag: str = "is_current") -> DataFrame:
    """Customer rows whose flag is exactly the text 'TRUE' (case and spaces
    matter). This is the wide table's test, stricter than the upsert's."""
    return customers.filter(F.col(flag) == F.lit("TRUE"))


def flatten_customer_accounts(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each current customer row paired with every account of its id.

    A customer without an account gives one row with NULL account columns;
    both ids come from the account side.
    """
    c, a = current.alias("c"), accounts.alias("a")
    return c.join(a, F.col("c.customer_id") == F.col("a.customer_id"), "left").select(
        F.col("a.account_id"),
        F.col("a.customer_id"),
        F.col("c.first_name"),
        F.col("c.last_name"),
        F.col("c.risk_rating"),
        F.col("c.country"),
        F.col("a.account_type"),
        F.col("a.open_date"),
        F.col("a.status"),
    )


@contextmanager
def cached_dimension(dimension: DataFrame) -> Iterator[DataFrame]:
    """``dimension`` kept by the executors while the block runs, for jobs that read it more than once.

    Jobs must end inside the block: it lets go of the rows however it is left.
    """
    held = dimension.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, written once, and hinted for broadcast if its files hold at most
    ``limit`` bytes.

    Its plan runs only for that write; a larger lookup is returned unhinted so
    the planner picks a shuffle join.
    """
    spark = df.sparkSession
    path = storage.new_run_folder(spark, "lookup")
    df.write.parquet(path)
    lookup = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(lookup) if storage.data_bytes(spark, path) <= limit else lookup


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str, broadcast: bool | None = None) -> DataFrame:
    """Left join of ``fact`` to every ``lookup`` row with the same key.

    ``broadcast=None`` checks the lookup's size first; True forces the hint.
    """
    side = lookup.filter(F.col(key).isNotNull())
    if broadcast is None:
        side = broadcast_if_small(side)
    elif broadcast:
        side = F.broadcast(side)
    return fact.join(side, key, "left")


def gold_transactions(
    fact: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    broadcast_lookups: bool | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The wide table: every fact row with customer, account, branch and
    product attributes; repeated dimension rows multiply fact rows. ``pairs``
    may hand in the flattened customers and accounts if they are at hand."""
    if pairs is None:
        pairs = flatten_customer_accounts(current_customers(customers), accounts)
    pairs = pairs.filter(F.col("account_id").isNotNull()).select(
        "account_id", "customer_id", "first_name", "last_name", "risk_rating", "country", "account_type")
    enriched = fact.select(
        "transaction_id", "account_id", "product_id", "branch_id", "transaction_date", "amount",
        "transaction_type", "channel",
    ).join(pairs, "account_id", "left")
    enriched = lookup_join(enriched, branches.select("branch_id", "branch_name", "region"), "branch_id", broadcast_lookups)
    enriched = lookup_join(
        enriched, products.select("product_id", "product_name", "product_category"), "product_id", broadcast_lookups
    )
    return enriched.select(*GOLD_COLUMNS)


# --- the wide table as the incremental runs leave it ----------------------------

_FROM, _TO = "_valid_from", "_valid_to"


def _in_force(day, frm, to):
    """The version valid from ``frm`` (inclusive) to ``to`` (exclusive, NULL
    for open) is in force on ``day``."""
    return (frm <= day) & (to.isNull() | (day < to))


def gold_as_of(
    fact: DataFrame,
    account_versions: DataFrame,
    customer_versions: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    delivery: str = "delivery_date",
) -> DataFrame:
    """The wide table where each fact row is enriched with the dimensions as
    they stood after the delivery that admitted it.

    ``fact`` carries its admitting ``delivery``. ``account_versions`` and
    ``customer_versions`` hold dimension rows with the interval of deliveries
    they were in force (``_valid_from``/``_valid_to``); ``branches`` and
    ``products`` carry the delivery that appended each row. Every join is an
    equi-join on the key plus an interval test, so each fact row meets only
    its key's few versions; branch and product lookups are broadcast.
    """
    cur = current_customers(customer_versions)
    c, a = cur.alias("c"), account_versions.alias("a")
    pairs = c.join(
        a,
        (F.col("c.customer_id") == F.col("a.customer_id"))
        & (F.col(f"a.{_TO}").isNull() | (F.col(f"c.{_FROM}") < F.col(f"a.{_TO}")))
        & (F.col(f"c.{_TO}").isNull() | (F.col(f"a.{_FROM}") < F.col(f"c.{_TO}"))),
        "inner",
    ).select(
        F.col("a.account_id").alias("_account_id"),
        F.col("a.customer_id"),
        F.col("c.first_name"), F.col("c.last_name"), F.col("c.risk_rating"), F.col("c.country"),
        F.col("a.account_type"),
        F.greatest(F.col(f"c.{_FROM}"), F.col(f"a.{_FROM}")).alias("_p_from"),
        F.least(F.col(f"c.{_TO}"), F.col(f"a.{_TO}")).alias("_p_to"),
    )
    f = fact.select(
        "transaction_id", "account_id", "product_id", "branch_id", "transaction_date", "amount",
        "transaction_type", "channel", F.col(delivery).alias("_day"),
    )
    day = F.col("_day")
    enriched = f.join(
        pairs, (F.col("account_id") == F.col("_account_id")) & _in_force(day, F.col("_p_from"), F.col("_p_to")), "left"
    )
    b = broadcast_if_small(branches.filter(F.col("branch_id").isNotNull()).select(
        F.col("branch_id").alias("_branch_id"), "branch_name", "region", F.col(delivery).alias("_b_day")))
    enriched = enriched.join(b, (F.col("branch_id") == F.col("_branch_id")) & (F.col("_b_day") <= day), "left")
    p = broadcast_if_small(products.filter(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("_product_id"), "product_name", "product_category", F.col(delivery).alias("_p_day")))
    enriched = enriched.join(p, (F.col("product_id") == F.col("_product_id")) & (F.col("_p_day") <= day), "left")
    return enriched.select(*GOLD_COLUMNS)
