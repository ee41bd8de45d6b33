"""Upserts of mutable dimensions, as DataFrame jobs over Parquet.

Two dimension behaviours:

* **SCD type 1** (:func:`scd1_upsert`): a key's row from the latest delivery
  replaces the earlier one whole, NULLs included; nothing is deleted.
* **Current-row upsert** (:func:`current_row_upsert`): only target rows whose
  flag reads current can match. Each matched current row is replaced whole
  by the delivery's row (a FALSE flag retires it); a key with no current row
  gets the delivery's rows inserted. Non-current rows never change.

Each behaviour has an *incremental* form, one delivery applied to the
dimension as it stood before it (used by the streaming loads), and a
*restatement* form that computes the dimension after a whole ordered history
in one pass. Both pick a delivery's winner among differing rows of one key
with the same deterministic rule, so both forms agree row for row.

Skew: every per-key step first collapses a delivery's rows of a key to one
summary row with an aggregation that combines map-side, so one key holding a
large share of the feed never lands whole on one task. The only window runs
over those summaries, whose size per key is bounded by the number of
deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parse import reads_true
from lakeledger.spec import DELIVERY

_CUR = "_cur"


def _winner_per_key(source: DataFrame, key: str, cols: list[str], prefer: list[str] = ()) -> DataFrame:
    """One row per key: the largest of (``prefer``, then the row's columns)."""
    others = [c for c in cols if c != key]
    packed = F.max(F.struct(*prefer, *others)).alias("_w")
    return source.groupBy(key).agg(packed).select(key, *[F.col(f"_w.{c}").alias(c) for c in others])


# --- SCD type 1 -------------------------------------------------------------


def latest_rows(source: DataFrame, key: str, order_by: str | None) -> DataFrame:
    """The rows of each key with its greatest ``order_by``; all rows without one."""
    if order_by is None:
        return source
    last = source.groupBy(key).agg(F.max(order_by).alias("_last"))
    return source.join(last, key).filter(F.col(order_by).eqNullSafe(F.col("_last"))).drop("_last")


def scd1_upsert(target: DataFrame, source: DataFrame, key: str, order_by: str | None = None) -> DataFrame:
    """Target after one delivery: source rows replace target rows with the
    same key, other source rows are inserted, the rest of the target stays.

    With ``order_by`` only a key's latest source rows count. If differing rows
    are left for a key, the largest row wins.
    """
    cols = target.columns
    source = latest_rows(source, key, order_by)
    winners = _winner_per_key(source.filter(F.col(key).isNotNull()), key, cols).select(*cols)
    kept = target.join(winners.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(winners)


def scd1_restate(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Dimension after applying every delivery of ``history`` in date order.

    ``history`` holds typed rows with ``delivery_date``; NULL keys are ignored.
    """
    ordered = [key, DELIVERY] + [c for c in cols if c != key]
    return _winner_per_key(history.filter(F.col(key).isNotNull()), key, ordered).select(*cols)


# --- current-row upsert --------------------------------------------------------


def current_row_upsert(target: DataFrame, source: DataFrame, key: str, flag: str,
                       order_by: str | None = None) -> DataFrame:
    """Target after one delivery under the current-row rule.

    Identical source rows count once. Among differing source rows of a key the
    winner is a row reading current if there is one, then the largest row. With
    ``order_by`` only a key's latest source rows count.
    """
    cols = target.columns
    source = latest_rows(source, key, order_by)
    src = source.filter(F.col(key).isNotNull()).select(*cols).distinct()
    tgt_cur = target.filter(reads_true(flag))
    tgt_old = target.filter(~reads_true(flag))
    winners = _winner_per_key(src.withColumn(_CUR, reads_true(flag)), key, cols, prefer=[_CUR])
    src_keys = winners.select(key)
    untouched = tgt_cur.join(src_keys, key, "left_anti")
    replaced = tgt_cur.select(key).join(winners, key, "inner").select(*cols)
    inserted = src.join(tgt_cur.select(key).distinct(), key, "left_anti")
    return tgt_old.unionByName(untouched).unionByName(replaced).unionByName(inserted.select(*cols))


def current_row_restate(history: DataFrame, key: str, cols: list[str], flag: str) -> DataFrame:
    """Dimension after applying every delivery of ``history`` in date order,
    starting from an empty dimension, under the current-row rule.

    Per key, with the winner rule of :func:`current_row_upsert` (a current row
    wins when the delivery has one), the key holds current rows after a
    delivery exactly when that delivery has a row reading current. So for
    each delivery of a key:

    * if the previous delivery left no current row, the delivery *inserts*
      all its distinct rows; the non-current ones are final, the current ones
      (``n`` of them) become the key's current rows;
    * otherwise it *matches*: the ``n`` current rows (``n`` set at the last
      insert) become copies of the winner, which are final if it is not
      current.

    After the key's last delivery its remaining current rows are added.
    """
    others = [c for c in cols if c != key]
    rows = distinct_history(history, key, cols, flag)
    summary = current_row_timeline(rows, key, cols)
    inserts = summary.filter("_insert").select(key, DELIVERY, "_last", "_n")
    from_inserts = rows.join(inserts, [key, DELIVERY], "inner").filter(
        ~F.col(_CUR) | (F.col("_last") & (F.col("_n") > 0))
    )
    copies = summary.filter(~F.col("_insert") & (~F.col("_w._cur") | F.col("_last"))).select(
        key, F.col("_w"), F.explode(F.sequence(F.lit(1), F.col("_c").cast("int"))).alias("_copy")
    )
    from_matches = copies.select(key, *[F.col(f"_w.{c}").alias(c) for c in others])
    return from_inserts.select(*cols).unionByName(from_matches.select(*cols))


def distinct_history(history: DataFrame, key: str, cols: list[str], flag: str) -> DataFrame:
    """Distinct typed rows per delivery with a non-NULL key, flagged ``_cur``."""
    return (
        history.filter(F.col(key).isNotNull())
        .select(*cols, DELIVERY)
        .distinct()
        .withColumn(_CUR, reads_true(flag))
    )


def current_row_timeline(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key and delivery describing what the delivery does.

    Columns: ``_n`` (distinct rows reading current), ``_rows`` (distinct
    rows), ``_w`` (the winner), ``_insert`` (no current row before it),
    ``_c`` (current rows it finds or leaves), ``_last`` (key's last delivery).
    """
    others = [c for c in cols if c != key]
    summary = rows.groupBy(key, DELIVERY).agg(
        F.sum(F.col(_CUR).cast("long")).alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.struct(_CUR, *others)).alias("_w"),
    )
    by_key = Window.partitionBy(key).orderBy(DELIVERY)
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        summary.withColumn("_prev_cur", F.coalesce(F.lag(F.col("_n") > 0).over(by_key), F.lit(False)))
        .withColumn("_insert", ~F.col("_prev_cur"))
        .withColumn("_c", F.last(F.when(F.col("_insert"), F.col("_n")), ignorenulls=True).over(upto))
        .withColumn("_last", F.lead(DELIVERY).over(by_key).isNull())
    )


def scd1_timeline(history: DataFrame, key: str) -> DataFrame:
    """One row per key and delivery holding it, with ``_update`` true when an
    earlier delivery already held the key."""
    keys = history.filter(F.col(key).isNotNull()).select(key, DELIVERY).distinct()
    prior = F.lag(DELIVERY).over(Window.partitionBy(key).orderBy(DELIVERY))
    return keys.withColumn("_update", prior.isNotNull())


# --- versions in force over time -------------------------------------------------

VALID_FROM, VALID_TO = "_valid_from", "_valid_to"


def scd1_versions(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Each key's row after every delivery holding it, with the deliveries it
    stays in force: from that delivery up to the key's next one."""
    others = [c for c in cols if c != key]
    per = history.filter(F.col(key).isNotNull()).groupBy(key, DELIVERY).agg(F.max(F.struct(*others)).alias("_w"))
    nxt = F.lead(DELIVERY).over(Window.partitionBy(key).orderBy(DELIVERY))
    return per.select(key, *[F.col(f"_w.{c}").alias(c) for c in others],
                      F.col(DELIVERY).alias(VALID_FROM), nxt.alias(VALID_TO))


def current_row_versions(history: DataFrame, key: str, cols: list[str], flag: str) -> DataFrame:
    """The rows reading current after each delivery of a key, with the
    deliveries they stay in force (see :func:`current_row_restate`)."""
    others = [c for c in cols if c != key]
    rows = distinct_history(history, key, cols, flag)
    tl = current_row_timeline(rows, key, cols).withColumn(
        VALID_TO, F.lead(DELIVERY).over(Window.partitionBy(key).orderBy(DELIVERY))
    )
    inserted = rows.filter(F.col(_CUR)).join(
        tl.filter(F.col("_insert") & (F.col("_n") > 0)).select(key, DELIVERY, VALID_TO), [key, DELIVERY]
    ).select(*cols, F.col(DELIVERY).alias(VALID_FROM), VALID_TO)
    matched = tl.filter(~F.col("_insert") & F.col("_w._cur")).select(
        key, "_w", DELIVERY, VALID_TO, F.explode(F.sequence(F.lit(1), F.col("_c").cast("int"))).alias("_copy")
    ).select(key, *[F.col(f"_w.{c}").alias(c) for c in others], F.col(DELIVERY).alias(VALID_FROM), VALID_TO)
    return inserted.unionByName(matched)
