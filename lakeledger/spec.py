"""Table specs: what each landing feed holds and how its silver table is built.

A :class:`FeedSpec` names the feed's text columns, the typed silver columns
with their parse rule, the key, and the load mode. The banking warehouse is
one preset of such specs (:data:`BANKING`); the loads take a spec instead of
hard-coding tables, so another star schema is a new preset, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions import parse

# Load modes of a silver table.
DEDUP_APPEND = "dedup_append"  # keep the first admitted row per key, drop late rows
SCD1 = "scd1"  # latest delivery's row replaces the key's row whole
CURRENT_UPSERT = "current_upsert"  # SCD1 against rows whose flag reads current
APPEND = "append"  # keep every row with a valid key

# Metadata columns every landed row carries.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"
DELIVERY = "delivery_date"


@dataclass(frozen=True)
class Col:
    """One typed silver column and the rule that parses it from text."""

    name: str
    kind: str = "text"  # text | id | date | timestamp | money
    fmt: str | None = None
    spark_type: str = "string"

    def parse(self, source: Column) -> Column:
        if self.kind == "id":
            return parse.to_int_id(source)
        if self.kind == "date":
            return parse.parse_date(source, self.fmt or "yyyy-MM-dd")
        if self.kind == "timestamp":
            return parse.parse_timestamp_utc(source, self.fmt or "yyyy-MM-dd HH:mm:ss")
        if self.kind == "money":
            return parse.parse_money(source)
        return source


def _id(name: str) -> Col:
    return Col(name, "id", spark_type="int")


def _date(name: str, fmt: str = "yyyy-MM-dd") -> Col:
    return Col(name, "date", fmt, "date")


@dataclass(frozen=True)
class FeedSpec:
    """A landing feed and the silver table built from it."""

    feed: str  # short feed name, also the landing folder name
    source_table: str  # landed table name
    raw_table: str  # raw (bronze) table name
    silver_table: str
    columns: tuple[Col, ...]
    key: str
    load: str
    required: tuple[str, ...] = ()
    date_column: str | None = None  # date checked by quality reports
    partition_by: tuple[str, ...] = ()
    event_time: str | None = None
    watermark_days: int = 0
    flag: str | None = None  # current-row flag for CURRENT_UPSERT
    load_time: str | None = None  # column that keeps when a row was loaded
    buckets: int = 16  # parts of a dimension, by a hash of its key; a load rewrites those that it touches
    extra_text: tuple[str, ...] = field(default=())  # landed text columns silver drops

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_columns(self) -> list[str]:
        return self.names + list(self.extra_text)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)

    def column(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)


TRANSACTIONS = FeedSpec(
    feed="transactions",
    source_table="txn_feed",
    raw_table="transactions_raw",
    silver_table="transactions_fact_silver",
    columns=(
        _id("transaction_id"),
        _id("account_id"),
        _id("product_id"),
        _id("branch_id"),
        _date("transaction_date"),
        Col("amount", "money", spark_type="decimal(18,2)"),
        Col("transaction_type"),
        Col("channel"),
    ),
    key="transaction_id",
    load=DEDUP_APPEND,
    required=("transaction_id", "transaction_date"),
    date_column="transaction_date",
    partition_by=("transaction_date",),
    event_time="transaction_date",
    watermark_days=2,
    extra_text=("memo",),
)

ACCOUNTS = FeedSpec(
    feed="accounts",
    source_table="account_feed",
    raw_table="accounts_raw",
    silver_table="dim_accounts",
    columns=(
        _id("account_id"),
        _id("customer_id"),
        Col("account_type"),
        Col("currency"),
        _date("open_date"),
        Col("status"),
    ),
    key="account_id",
    load=SCD1,
    required=("account_id",),
    date_column="open_date",
)

CUSTOMERS = FeedSpec(
    feed="customer",
    source_table="customer_feed",
    raw_table="customer_raw",
    silver_table="dim_customer",
    columns=(
        _id("customer_id"),
        Col("first_name"),
        Col("last_name"),
        Col("email"),
        Col("phone"),
        Col("country"),
        Col("risk_rating"),
        _date("effective_start_date", "dd-MM-yyyy"),
        Col("effective_end_date", "timestamp", "yyyy-MM-dd HH:mm:ss", "timestamp"),
        Col("is_current"),
    ),
    key="customer_id",
    load=CURRENT_UPSERT,
    required=("customer_id",),
    date_column="effective_start_date",
    flag="is_current",
    load_time="event_date",
)

BRANCHES = FeedSpec(
    feed="branch",
    source_table="branch_feed",
    raw_table="branch_raw",
    silver_table="dim_branch",
    columns=(_id("branch_id"), Col("branch_name"), Col("region")),
    key="branch_id",
    load=APPEND,
    required=("branch_id",),
)

PRODUCTS = FeedSpec(
    feed="product",
    source_table="product_feed",
    raw_table="product_raw",
    silver_table="dim_product",
    columns=(_id("product_id"), Col("product_name"), Col("product_category")),
    key="product_id",
    load=APPEND,
    required=("product_id",),
)

# The banking preset, in the order the loads run.
BANKING: tuple[FeedSpec, ...] = (TRANSACTIONS, CUSTOMERS, ACCOUNTS, BRANCHES, PRODUCTS)

# Column order of the wide reporting table.
GOLD_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "risk_rating",
    "country",
    "account_type",
    "transaction_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "channel",
    "branch_name",
    "region",
    "product_name",
    "product_category",
)


def unreadable(column: Col) -> Column:
    """Whether a landed text holds something that its silver type cannot."""
    text = F.col(column.name)
    return F.coalesce((text != "") & column.parse(text).isNull(), F.lit(False))


def conform(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = (), on_error: str = "null") -> DataFrame:
    """Cast a landed (all-text) feed to the spec's silver types by column name.

    Text that does not parse becomes NULL, or with ``on_error="fail"`` ends the
    job with an error that names the column and the text.

    ``keep`` lists extra columns (metadata such as ``delivery_date``) passed
    through unchanged.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error is 'null' or 'fail', not {on_error!r}")

    def typed(c: Col) -> Column:
        value = c.parse(F.col(c.name)).cast(c.spark_type)
        if on_error == "fail" and c.kind != "text":
            wrong = F.raise_error(F.concat(F.lit(f"{spec.feed}.{c.name} cannot hold: "), F.col(c.name)))
            value = F.when(unreadable(c), wrong.cast(c.spark_type)).otherwise(value)
        return value.alias(c.name)

    return df.select(*map(typed, spec.columns), *[F.col(k) for k in keep])


def require_not_null(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows whose required columns are all non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def stamp_load_time(df: DataFrame, name: str = "event_date", now=None) -> DataFrame:
    """Adds the processing time as ``name`` (a fixed ``now`` makes runs
    reproducible). Silver tables store it only when their spec lists it."""
    return df.withColumn(name, F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))
