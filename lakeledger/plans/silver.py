"""Silver tables restated from a folder of landed feeds, in one batch pass each.

Each function returns the silver table exactly as the incremental loads in
``lakeledger.streaming`` leave it after every delivery has been applied in
date order, but computed as a single DataFrame job: no per-delivery replay,
one shuffle for the fact's dedup, one aggregation per dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lakeledger.operators.dedup import admitted_facts
from lakeledger.operators.upsert import current_row_restate, scd1_restate
from lakeledger.sources.feeds import ROW_TAG, read_feed
from lakeledger.spec import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DELIVERY,
    PRODUCTS,
    TRANSACTIONS,
    FeedSpec,
    conform,
    require_not_null,
)
from lakeledger.streaming.storage import stored


def typed_feed(spark: SparkSession, folder: str, spec: FeedSpec, tag: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """A feed cast to its silver types, with ``delivery_date`` (and the row
    tag when asked)."""
    raw = read_feed(spark, folder, spec, tag=tag)
    return conform(raw, spec, keep=(DELIVERY,) + ((ROW_TAG,) if tag else ()) + keep)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact: valid, not late, first admitted copy per transaction id."""
    return admitted_facts(typed_feed(spark, folder, TRANSACTIONS), TRANSACTIONS).select(*TRANSACTIONS.names)


def silver_transactions_with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with the delivery that admitted each row."""
    return admitted_facts(typed_feed(spark, folder, TRANSACTIONS), TRANSACTIONS).select(*TRANSACTIONS.names, DELIVERY)


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts at their latest delivered state (SCD type 1)."""
    return scd1_restate(typed_feed(spark, folder, ACCOUNTS), ACCOUNTS.key, ACCOUNTS.names)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers under the current-row upsert rule."""
    return current_row_restate(typed_feed(spark, folder, CUSTOMERS), CUSTOMERS.key, CUSTOMERS.names, CUSTOMERS.flag)


def silver_appended(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Every row with a valid key, repeats kept (append-only dimensions)."""
    return require_not_null(typed_feed(spark, folder, spec), spec.required).select(*spec.names)


def silver_branches(spark: SparkSession, folder: str) -> DataFrame:
    return silver_appended(spark, folder, BRANCHES)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver_appended(spark, folder, PRODUCTS)


@dataclass
class Silver:
    """The five silver tables of one landed folder, built lazily."""

    spark: SparkSession
    folder: str

    def fact_once(self) -> Silver:
        """The same tables with the fact written first, for plans that read it several times."""
        self.transactions = stored(self.transactions, "fact")
        return self

    @cached_property
    def transactions(self) -> DataFrame:
        return silver_transactions(self.spark, self.folder)

    @cached_property
    def accounts(self) -> DataFrame:
        return silver_accounts(self.spark, self.folder)

    @cached_property
    def customers(self) -> DataFrame:
        return silver_customers(self.spark, self.folder)

    @cached_property
    def branches(self) -> DataFrame:
        return silver_branches(self.spark, self.folder)

    @cached_property
    def products(self) -> DataFrame:
        return silver_products(self.spark, self.folder)
