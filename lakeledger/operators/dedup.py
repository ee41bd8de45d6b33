"""Late-data and duplicate handling for the append-only fact, in batch form.

The incremental fact load (``lakeledger.streaming.silver``) applies a two-day
event-time watermark and keeps the first admitted row per id, one delivery
per micro-batch. The functions here compute exactly the same outcome for a
whole landed history in one pass, which is how a warehouse is rebuilt or
audited without replaying every delivery:

* the watermark of delivery N is the latest valid event date of deliveries
  1..N-1, minus the delay (none for the first delivery);
* a valid row dated on or before its delivery's watermark is *late*;
* among the remaining rows, the copy from the earliest delivery is
  *admitted*; every other copy is a *duplicate*.

The per-delivery watermark table has one row per delivery day, so it stays
tiny however large the fact grows; the dedup is one aggregation keyed by id,
which Spark combines map-side before the shuffle, so a hot id is reduced to
one row per map task instead of landing whole on one reducer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lakeledger.spec import DELIVERY, FeedSpec

INVALID_ID = "invalid_id"
INVALID_DATE = "invalid_date"
LATE = "late"
DUPLICATE = "duplicate"
ADMITTED = "admitted"


def delivery_watermarks(typed: DataFrame, spec: FeedSpec, newest: date | None = None) -> DataFrame:
    """One row per delivery: ``delivery_date``, ``max_valid_date`` and its
    ``watermark`` (NULL for the first delivery). ``newest`` is the latest valid
    date of deliveries before those in ``typed``."""
    key, when_col = spec.key, spec.event_time
    valid = F.col(key).isNotNull() & F.col(when_col).isNotNull()
    per = typed.groupBy(DELIVERY).agg(F.max(F.when(valid, F.col(when_col))).alias("max_valid_date"))
    before = Window.orderBy(DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        DELIVERY,
        "max_valid_date",
        F.date_sub(F.greatest(F.max("max_valid_date").over(before), F.lit(newest).cast("date")), spec.watermark_days).alias("watermark"),
    )


def with_status(typed: DataFrame, spec: FeedSpec, newest: date | None = None) -> DataFrame:
    """Adds ``watermark`` and ``status``: invalid_id, invalid_date, late, or
    NULL for rows still eligible for admission."""
    wm = delivery_watermarks(typed, spec, newest).select(DELIVERY, "watermark")
    key, when_col = F.col(spec.key), F.col(spec.event_time)
    status = (
        F.when(key.isNull(), F.lit(INVALID_ID))
        .when(when_col.isNull(), F.lit(INVALID_DATE))
        .when(F.col("watermark").isNotNull() & (when_col <= F.col("watermark")), F.lit(LATE))
    )
    # One row per delivery day: small however large the feed grows.
    return typed.join(F.broadcast(wm), DELIVERY, "left").withColumn("status", status)


def first_admitted(candidates: DataFrame, spec: FeedSpec, order: list[str]) -> DataFrame:
    """The admitted row per key among eligible rows: earliest delivery first,
    then the greatest of ``order`` (NULL lowest; columns carried along with the row)."""
    keep = [c for c in candidates.columns if c not in (spec.key, DELIVERY)]
    ordered = [c for c in order if c != DELIVERY] + [c for c in keep if c not in order]
    day = F.unix_date(DELIVERY) if isinstance(candidates.schema[DELIVERY].dataType, DateType) else F.col(DELIVERY)
    win = F.max(F.struct((-day).alias("_earliest"), DELIVERY, *ordered)).alias("_w")
    return candidates.groupBy(spec.key).agg(win).select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in (DELIVERY, *ordered)])


def admitted_facts(typed: DataFrame, spec: FeedSpec, tag: str | None = None) -> DataFrame:
    """Admitted fact rows (silver columns plus ``delivery_date``)."""
    eligible = with_status(typed, spec).filter(F.col("status").isNull())
    cols = spec.names + [DELIVERY] + ([tag] if tag else [])
    # Content decides among differing copies; the tag only separates exact
    # repeats, so the admitted values do not depend on the file layout.
    order = [c for c in spec.names if c != spec.key] + ([tag] if tag else [])
    return first_admitted(eligible.select(*cols), spec, order)
