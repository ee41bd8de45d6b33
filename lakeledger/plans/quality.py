"""Data-quality, audit and reconciliation reports on the feeds and layers.

They answer "what did the loads reject, and why", "which keys multiply the
wide table" and "do the layers agree", using the same casts, watermark and
winner rules as the loads themselves, so a report never disagrees with the
table it explains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import enrich
from lakeledger.operators.dedup import (
    DUPLICATE,
    INVALID_DATE,
    INVALID_ID,
    LATE,
    first_admitted,
    with_status,
)
from lakeledger.operators.upsert import current_row_timeline, distinct_history, scd1_timeline
from lakeledger.plans.gold import gold_from_silver
from lakeledger.plans.silver import Silver, typed_feed
from lakeledger.sources.feeds import ROW_TAG, read_feed
from lakeledger.spec import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DELIVERY,
    LANDED_AT,
    PRODUCTS,
    SOURCE_FILE,
    TRANSACTIONS,
    conform,
)
from lakeledger.functions.parse import parse_date, reads_true, to_int_id
from lakeledger.streaming.storage import stored

MONEY_SUM = "decimal(28,2)"


def _fact_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed transaction row, typed, with its raw text, row tag,
    delivery watermark and rejection status (NULL when eligible)."""
    keep = (SOURCE_FILE, LANDED_AT, "_raw_id", "_raw_date", "_raw_amount")
    raw = read_feed(spark, folder, TRANSACTIONS, tag=True).select(
        "*",
        F.col("transaction_id").alias("_raw_id"),
        F.col("transaction_date").alias("_raw_date"),
        F.col("amount").alias("_raw_amount"),
    )
    typed = conform(raw, TRANSACTIONS, keep=(DELIVERY, ROW_TAG) + keep)
    return with_status(typed, TRANSACTIONS)


def _winners(status: DataFrame) -> DataFrame:
    eligible = status.filter(F.col("status").isNull())
    order = [c for c in TRANSACTIONS.names if c != TRANSACTIONS.key] + [ROW_TAG]
    return first_admitted(eligible.select(*TRANSACTIONS.names, DELIVERY, ROW_TAG), TRANSACTIONS, order)


def classified_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed transaction row with its final outcome in ``status``:
    invalid_id, invalid_date, late, duplicate or admitted."""
    status = _fact_status(spark, folder)
    won = _winners(status).select(TRANSACTIONS.key, ROW_TAG).withColumn("_won", F.lit(True))
    out = status.join(won, [TRANSACTIONS.key, ROW_TAG], "left")
    final = F.coalesce(
        F.col("status"), F.when(F.col("_won"), F.lit("admitted")).otherwise(F.lit(DUPLICATE))
    )
    return out.withColumn("status", final).drop("_won")


def txn_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction rows the fact load does not admit, with the reason, written as a table of their own."""
    c = classified_transactions(spark, folder).filter(F.col("status") != "admitted")
    return stored(c.select(
        SOURCE_FILE,
        LANDED_AT,
        F.col("_raw_id").alias("transaction_id"),
        F.col("_raw_date").alias("transaction_date"),
        F.col("_raw_amount").alias("amount"),
        F.col("status").alias("reason"),
    ), "quarantine")


def late_transaction_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed rows dated on or before their delivery's watermark."""
    s = _fact_status(spark, folder).filter(F.col("status") == LATE)
    return s.select(
        "transaction_id", "transaction_date", F.col(DELIVERY).alias("landed_date"), "watermark", SOURCE_FILE
    )


def delivery_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows in, admitted, invalid, late and duplicate, and its watermark."""
    status = _fact_status(spark, folder)
    per = status.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.sum(F.col("status").isin(INVALID_ID, INVALID_DATE).cast("long")).alias("invalid"),
        F.sum((F.col("status") == LATE).cast("long")).alias("late"),
        F.count(F.when(F.col("status").isNull(), F.lit(1))).alias("_eligible"),
        F.max("watermark").alias("watermark"),
    )
    admitted = _winners(status).groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("admitted"))
    joined = per.join(admitted, DELIVERY, "left").withColumn("admitted", F.coalesce("admitted", F.lit(0)))
    return joined.select(
        DELIVERY,
        "input_rows",
        F.col("admitted").cast("long").alias("admitted"),
        F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        (F.col("_eligible") - F.col("admitted")).cast("long").alias("duplicate"),
        "watermark",
    )


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids held by two or more landed rows."""
    raw = read_feed(spark, folder, TRANSACTIONS).withColumn("_id", to_int_id("transaction_id"))
    business = [c for c in TRANSACTIONS.names if c != "transaction_id"]
    per = raw.filter(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*business)).alias("versions"),
        F.min(LANDED_AT).alias("first_landed"),
        F.max(LANDED_AT).alias("last_landed"),
    )
    return per.filter(F.col("copies") >= 2).select(
        F.col("_id").alias("transaction_id"), "copies", "versions", "first_landed", "last_landed"
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row: 32 bytes that tell rows apart as all their text does.

    Each value follows its length, so that neither NULL and empty text nor shifted values give the same digest.
    """
    text = [F.col(c).cast("string") if t != "timestamp" else F.unix_micros(c).cast("string") for c, t in df.dtypes]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing feed: rows, unusable keys, unparseable dates and exact repeats."""
    parts = []
    for spec in (TRANSACTIONS, ACCOUNTS, CUSTOMERS, BRANCHES, PRODUCTS):
        raw = read_feed(spark, folder, spec).drop(DELIVERY)
        if spec.date_column:
            col = spec.column(spec.date_column)
            bad_date = F.col(spec.date_column).isNotNull() & parse_date(spec.date_column, col.fmt).isNull()
        else:
            bad_date = F.lit(False)
        parts.append(
            raw.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(to_int_id(spec.key).isNull().cast("long")).alias("bad_key"),
                F.sum(bad_date.cast("long")).alias("bad_date"),
                F.countDistinct(row_digest(raw)).alias("_distinct"),
            ).select(
                F.lit(spec.feed).alias("feed"),
                "rows",
                F.coalesce("bad_key", F.lit(0)).alias("bad_key"),
                F.coalesce("bad_date", F.lit(0)).alias("bad_date"),
                (F.col("rows") - F.col("_distinct")).alias("repeats"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids one delivery sends in two or more differing cast versions."""
    parts = []
    for name, spec in (("accounts", ACCOUNTS), ("customers", CUSTOMERS)):
        t = typed_feed(spark, folder, spec).filter(F.col(spec.key).isNotNull())
        per = t.groupBy(DELIVERY, spec.key).agg(
            F.countDistinct(F.struct(*spec.names)).alias("versions"), F.count(F.lit(1)).alias("copies")
        )
        parts.append(
            per.filter(F.col("versions") >= 2).select(
                F.lit(name).alias("feed"), DELIVERY, F.col(spec.key).alias("id"), "versions", "copies"
            )
        )
    return parts[0].unionByName(parts[1])


def dimension_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys held by several rows, which multiply wide-table rows."""
    s = Silver(spark, folder)
    tables = (
        ("branches", s.branches, "branch_id"),
        ("products", s.products, "product_id"),
        ("current_customers", enrich.current_customers(s.customers), "customer_id"),
    )
    parts = []
    for name, df, key in tables:
        per = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*df.columns)).alias("versions")
        )
        parts.append(
            per.filter(F.col("rows") >= 2).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "rows", "versions")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose flag the upsert and the wide table read differently."""
    c = Silver(spark, folder).customers
    odd = ~F.coalesce(F.col("is_current").isin("TRUE", "FALSE"), F.lit(False))
    return c.filter(odd).select(
        "customer_id", "is_current", reads_true("is_current").alias("upsert_current"), F.lit(False).alias("gold_current")
    )


def orphan_account_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose owner has no current customer row, with the reason."""
    s = Silver(spark, folder)
    owners = s.customers.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("is_current") == "TRUE", F.lit(False))).alias("_current")
    )
    a = s.accounts.join(owners, "customer_id", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_current").isNull(), F.lit("unknown_customer"))
        .when(~F.col("_current"), F.lit("not_current"))
    )
    return a.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("account_id", "customer_id", "reason")


def orphan_transaction_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and kind of reference, fact rows pointing to no dimension row."""
    s = Silver(spark, folder).fact_once()
    refs = (
        ("account", "account_id", s.accounts, False),
        ("branch", "branch_id", s.branches, True),
        ("product", "product_id", s.products, True),
    )
    parts = []
    for ref, key, dim, small in refs:
        keys = dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
        keys = enrich.broadcast_if_small(keys) if small else keys
        j = s.transactions.select("transaction_date", "amount", key).join(keys, key, "left")
        orphan = F.col(key).isNotNull() & F.col("_known").isNull()
        per = j.groupBy("transaction_date").agg(
            F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"),
            F.sum(F.when(orphan, F.col("amount"))).cast(MONEY_SUM).alias("orphan_amount"),
            F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_refs"),
        )
        parts.append(
            per.filter(F.col("orphan_rows") > 0).select(
                "transaction_date", F.lit(ref).alias("ref"), "orphan_rows", "orphan_amount", "null_refs"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per booking day in the feed, the fact and the wide table."""
    s = Silver(spark, folder).fact_once()
    feed = read_feed(spark, folder, TRANSACTIONS).select(parse_date("transaction_date").alias("transaction_date"))
    feed = feed.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    fact = s.transactions.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("amount").cast(MONEY_SUM).alias("fact_amount")
    )
    gold = gold_from_silver(s).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.countDistinct("transaction_id").alias("gold_ids"),
        F.sum("amount").cast(MONEY_SUM).alias("gold_amount"),
    )
    j = feed.join(fact, "transaction_date", "full_outer").join(gold, "transaction_date", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select(
        "transaction_date",
        F.coalesce("feed_rows", zero).alias("feed_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        "fact_amount",
        F.coalesce("gold_rows", zero).alias("gold_rows"),
        F.coalesce("gold_ids", zero).alias("gold_ids"),
        "gold_amount",
    )


def gold_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions appearing more than once in the wide table, with the
    number of matching rows in each lookup."""
    s = Silver(spark, folder).fact_once()

    def counts(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))

    with enrich.cached_dimension(enrich.flatten_customer_accounts(enrich.current_customers(s.customers), s.accounts)) as pairs:
        multi = gold_from_silver(s, pairs=pairs).groupBy("transaction_id").agg(
            F.count(F.lit(1)).alias("gold_rows")).filter(F.col("gold_rows") > 1)
        facts = multi.join(s.transactions.select("transaction_id", "account_id", "branch_id", "product_id"), "transaction_id")
        out = (
            facts.join(counts(pairs, "account_id", "account_matches"), "account_id", "left")
            .join(counts(s.branches, "branch_id", "branch_matches"), "branch_id", "left")
            .join(counts(s.products, "product_id", "product_matches"), "product_id", "left")
        )
        zero = F.lit(0).cast("long")
        return stored(out.select(
            "transaction_id",
            "gold_rows",
            F.coalesce("account_matches", zero).alias("account_matches"),
            F.coalesce("branch_matches", zero).alias("branch_matches"),
            F.coalesce("product_matches", zero).alias("product_matches"),
        ), "fanout")


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery did to the account and customer dimensions, per id."""
    acc = scd1_timeline(typed_feed(spark, folder, ACCOUNTS), ACCOUNTS.key).select(
        F.lit("accounts").alias("feed"),
        DELIVERY,
        F.col(ACCOUNTS.key).alias("id"),
        F.when(F.col("_update"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.col("_update").cast("long").alias("rows_replaced"),
        (~F.col("_update")).cast("long").alias("rows_inserted"),
    )
    rows = distinct_history(typed_feed(spark, folder, CUSTOMERS), CUSTOMERS.key, CUSTOMERS.names, CUSTOMERS.flag)
    tl = current_row_timeline(rows, CUSTOMERS.key, CUSTOMERS.names)
    cust = tl.select(
        F.lit("customers").alias("feed"),
        DELIVERY,
        F.col(CUSTOMERS.key).alias("id"),
        F.when(F.col("_insert"), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.when(F.col("_insert"), F.lit(0)).otherwise(F.col("_c")).cast("long").alias("rows_replaced"),
        F.when(F.col("_insert"), F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("rows_inserted"),
    )
    return acc.unionByName(cust)


def silver_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each silver table (the silver refresh's report)."""
    s = Silver(spark, folder)
    names = {"transactions": s.transactions, "customers": s.customers, "accounts": s.accounts,
             "branches": s.branches, "products": s.products}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

