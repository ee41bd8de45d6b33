"""Silver loads: each applies the deliveries that its table lacks, in order.

A load takes any number of deliveries at once and leaves what one run for each would leave:
the rules are those of :mod:`lakeledger.operators`, which tell deliveries apart by a number
that every row carries.

* Fact: rows without id or date go first, then late rows under the watermark of their own
  delivery, then repeats of an id, within the load and in the table. Only the days that
  gained rows are written anew, each into as few files as its size asks for.
* Accounts and customers: the deliveries' rows join the dimension's history, in buckets by
  a hash of the key. Only the touched buckets are read, and their current rows computed anew.
* Branches and products: every valid row is appended.

With ``on_error="fail"`` text that a column cannot hold ends the load before its table changes.
:func:`bounded_fact_query` is the variant whose memory of ids is capped.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.operators import dedup
from lakeledger.operators.upsert import current_row_restate, scd1_restate
from lakeledger.spec import CURRENT_UPSERT, DEDUP_APPEND, DELIVERY, SCD1, FeedSpec, conform, require_not_null, stamp_load_time
from lakeledger.streaming import deliveries, storage
from lakeledger.streaming.storage import Warehouse, stored
from lakeledger.streaming.tables import PART, PartTable

#: Ids are looked up in the fact by ranges of two to this power.
ID_RANGE_BITS = 20
LOAD_LOG_DDL = (f"{deliveries.NUMBER_DDL}, input_rows long, admitted long, invalid long, late long, duplicate long, "
                "watermark date, newest date")
GAINED_DDL = f"{deliveries.NUMBER_DDL}, transaction_date date, rows_added long"


def silver_table(wh: Warehouse, spec: FeedSpec) -> PartTable:
    """The rows of a silver table; the fact and appended dimensions also know each row's delivery."""
    more = "" if spec.load in (SCD1, CURRENT_UPSERT) else f", {deliveries.NUMBER_DDL}"
    return PartTable(wh.silver(spec), spec.ddl + more)


def history_table(wh: Warehouse, spec: FeedSpec) -> PartTable:
    """Every distinct valid row of a dimension's feed with its delivery."""
    stamp = f", {spec.load_time} timestamp" if spec.load_time else ""
    return PartTable(f"{wh.silver(spec)}_history", f"{spec.ddl}, {deliveries.NUMBER_DDL}{stamp}")


def load_log(wh: Warehouse) -> PartTable:
    """What the fact load made of each delivery's rows."""
    return PartTable(wh.table("silver", "fact_loads"), LOAD_LOG_DDL)


def gained_log(wh: Warehouse) -> PartTable:
    """Days of the fact that each delivery added rows to."""
    return PartTable(wh.table("silver", "fact_days"), GAINED_DDL)


def _seen(fact: PartTable, rows: DataFrame, key: str) -> DataFrame:
    """Ids of the fact in the ranges that ``rows`` fall into; file statistics rule out the rest."""
    blocks = sorted(r[0] for r in rows.select(F.shiftright(key, ID_RANGE_BITS)).distinct().collect())
    ranges: list[list[int]] = []
    for block in blocks:  # a 32-bit id leaves 4096 blocks at most
        if ranges and ranges[-1][1] == block - 1:
            ranges[-1][1] = block
        else:
            ranges.append([block, block])
    near = F.lit(False)
    for low, high in ranges:
        near = near | F.col(key).between(low << ID_RANGE_BITS, ((high + 1) << ID_RANGE_BITS) - 1)
    return fact.read(rows.sparkSession).where(near).select(key)


def load_fact(spark: SparkSession, wh: Warehouse, spec: FeedSpec, on_error: str = "null") -> None:
    fact, log, gained = silver_table(wh, spec), load_log(wh), gained_log(wh)
    before = fact.state(spark)
    new = [d for d in deliveries.announced(spark, wh, before["number"]) if spec.feed in d.raw]
    if not new:
        return
    number = new[-1].number
    newest = date.fromisoformat(before["newest"]) if before.get("newest") else None
    typed = conform(deliveries.raw_rows(spark, wh, spec, new), spec, keep=(DELIVERY,), on_error=on_error)
    judged = dedup.with_status(typed, spec, newest)
    first = dedup.first_admitted(judged.where(F.col("status").isNull()).select(*spec.names, DELIVERY), spec,
                                 [c for c in spec.names if c != spec.key])
    if before["parts"]:
        # Never broadcast: file sizes make a column of ids look small, but a task would hold all of them.
        seen = _seen(fact, typed.where(F.col(spec.key).isNotNull()), spec.key).hint("merge")
        first = first.join(seen, spec.key, "left_anti")
    added = stored(first, "admitted")

    days = added.groupBy(DELIVERY, spec.event_time).agg(F.count(F.lit(1)).alias("rows_added")).withColumn(PART, F.lit(number))
    gained.commit(spark, number, gained.write(days))
    admitted = gained.read(spark, {str(number)}).groupBy(DELIVERY).agg(F.sum("rows_added").alias("admitted"))
    valid = F.coalesce(F.col("status") == dedup.LATE, F.lit(True))
    counts = judged.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(~valid).alias("invalid"),
        F.count_if(F.col("status") == dedup.LATE).alias("late"), F.max("watermark").alias("watermark"),
        F.max(F.when(valid, F.col(spec.event_time))).alias("newest"),
    ).join(admitted, DELIVERY, "left").withColumn("admitted", F.coalesce("admitted", F.lit(0)))
    log.commit(spark, number, log.write(counts.withColumn(
        "duplicate", F.expr("input_rows - invalid - late - admitted")).withColumn(PART, F.lit(number))))
    now = log.read(spark, {str(number)}).agg(F.max("newest")).first()[0]

    touched = {str(r[0]) for r in gained.read(spark, {str(number)}).select(spec.event_time).distinct().collect()}
    rows = added.select(*fact.schema.names)
    if touched & before["parts"].keys():
        rows = fact.read(spark, touched).unionByName(rows)
    newest = max((d for d in (now, newest) if d), default=None)
    # The fact's own log comes last: until then a repeated run does all of this again.
    fact.commit(spark, number, fact.write(rows.withColumn(PART, F.col(spec.event_time))) if touched else {},
                newest=newest and newest.isoformat())


def load_dimension(spark: SparkSession, wh: Warehouse, spec: FeedSpec, on_error: str = "null", now: datetime | None = None) -> None:
    """Applies deliveries to the buckets that hold their keys. ``now`` is the load time to stamp."""
    table, history = silver_table(wh, spec), history_table(wh, spec)
    new = [d for d in deliveries.announced(spark, wh, table.state(spark)["number"]) if spec.feed in d.raw]
    if not new:
        return
    number, bucket = new[-1].number, F.pmod(F.xxhash64(spec.key), F.lit(spec.buckets))
    if history.state(spark)["number"] < number:
        typed = conform(deliveries.raw_rows(spark, wh, spec, new), spec, keep=(DELIVERY,), on_error=on_error)
        rows = require_not_null(typed, spec.required).distinct()
        if spec.load_time:
            rows = stamp_load_time(rows, spec.load_time, now or datetime.now(timezone.utc))
        history.commit(spark, number, history.write(rows.withColumn(PART, bucket)), replace=False)
    touched = {part for part, held in history.state(spark)["parts"].items() if held["changed"] > table.state(spark)["number"]}
    past = history.read(spark, touched)
    after = (scd1_restate(past, spec.key, spec.names) if spec.load == SCD1
             else current_row_restate(past, spec.key, spec.names, spec.flag))
    table.commit(spark, number, table.write(after.withColumn(PART, bucket)) if touched else {})


def load_appended(spark: SparkSession, wh: Warehouse, spec: FeedSpec, on_error: str = "null") -> None:
    """Adds every row with a valid key as sent."""
    table = silver_table(wh, spec)
    new = [d for d in deliveries.announced(spark, wh, table.state(spark)["number"]) if spec.feed in d.raw]
    if new:
        typed = conform(deliveries.raw_rows(spark, wh, spec, new), spec, keep=(DELIVERY,), on_error=on_error)
        rows = require_not_null(typed, spec.required).withColumn(PART, F.lit(new[-1].number))
        table.commit(spark, new[-1].number, table.write(rows))


def start_load(spark: SparkSession, wh: Warehouse, spec: FeedSpec, on_error: str = "null") -> StreamingQuery:
    """Starts the silver load that the spec's load mode calls for; it follows the announced deliveries."""
    load = load_fact if spec.load == DEDUP_APPEND else load_dimension if spec.load in (SCD1, CURRENT_UPSERT) else load_appended
    return deliveries.follow(spark, wh, "silver", spec.silver_table, lambda: load(spark, wh, spec, on_error))


def read_silver(spark: SparkSession, wh: Warehouse, spec: FeedSpec) -> DataFrame:
    """The current silver table of a spec (empty before its first run)."""
    return silver_table(wh, spec).read(spark).select(*spec.names)


# --- dedup with a capped memory ---------------------------------------------------


def remembered_ids(wh: Warehouse, spec: FeedSpec, target: str) -> PartTable:
    """Ids that a bounded load still knows, and the watermark that makes it forget each."""
    return PartTable(wh.table("silver", f"{target}_ids"), f"{spec.key} {spec.column(spec.key).spark_type}, expires date")


def load_bounded_fact(spark: SparkSession, wh: Warehouse, spec: FeedSpec, target: str) -> None:
    """Applies deliveries to ``target`` in order, with no more memory than the ids of the late window.

    An id is admitted if it is not remembered. It is forgotten after the delivery whose watermark
    reaches its date plus the delay. All deliveries of a load are judged in one job: of each id only one
    row for each delivery is left when its copies are gone through in order.
    """
    ids, out = remembered_ids(wh, spec, target), wh.table("silver", target)
    before = ids.state(spark)
    new = [d for d in deliveries.announced(spark, wh, before["number"]) if spec.feed in d.raw]
    # A load that died after it had added its rows is done again for the same deliveries.
    pending = [n for n in (int(x.split("=")[1]) for x in storage.list_names(spark, out) if x.startswith("load=")) if n > before["number"]]
    now = [d for d in new if not pending or d.number <= pending[0]]
    if not now:
        return
    number, newest, mark = now[-1].number, *(before.get(x) and date.fromisoformat(before[x]) for x in ("newest", "watermark"))
    typed = conform(deliveries.raw_rows(spark, wh, spec, now), spec, keep=(DELIVERY,))
    marks = dedup.delivery_watermarks(typed, spec, newest).orderBy(DELIVERY).collect()  # one small row for each delivery
    limits = spark.createDataFrame(
        [(m[DELIVERY], m["watermark"], last) for m, last in zip(marks, [mark, *(m["watermark"] for m in marks)])],
        f"{deliveries.NUMBER_DDL}, late date, forgotten date")
    if marks:
        mark, newest = marks[-1]["watermark"], max((d for d in (newest, *(m["max_valid_date"] for m in marks)) if d), default=None)

    copies = (
        require_not_null(typed, spec.required).join(F.broadcast(limits), DELIVERY)
        .where(F.col("late").isNull() | (F.col(spec.event_time) > F.col("late")))
        .groupBy(spec.key, DELIVERY, "forgotten").agg(F.max(F.struct(*[c for c in spec.names if c != spec.key])).alias("row"))
        .groupBy(spec.key).agg(F.array_sort(F.collect_list(F.struct(DELIVERY, "forgotten", "row"))).alias("copies")))

    def judge(held: Column, copy: Column) -> Column:
        free = held["expires"].isNull() | F.coalesce(held["expires"] <= copy["forgotten"], F.lit(False))
        admitted = F.struct(F.date_add(copy["row"][spec.event_time], spec.watermark_days).alias("expires"),
                            F.concat(held["rows"], F.array(copy["row"])).alias("rows"))
        return F.when(free, admitted).otherwise(held)

    judged = stored(copies.join(ids.read(spark).hint("merge"), spec.key, "full").select(spec.key, F.coalesce(
        F.aggregate("copies", F.struct("expires", F.slice("copies.row", 1, 0).alias("rows")), judge),
        F.struct("expires", F.slice("copies.row", 1, 0).alias("rows"))).alias("held")), "judged")
    attempt = f"{wh.root}/unfinished/{target}-{number}-{uuid.uuid4().hex}"
    (judged.select(spec.key, F.inline("held.rows")).select(*spec.names).hint("rebalance", *spec.partition_by)
     .write.partitionBy(*spec.partition_by).parquet(attempt))
    storage.rename(spark, attempt, f"{out}/load={number:010d}")
    known = judged.select(spec.key, "held.expires").where(F.lit(mark is None) | (F.col("expires") > F.lit(mark).cast("date")))
    ids.commit(spark, number, ids.write(known.withColumn(PART, F.lit("all"))), newest=newest and newest.isoformat(),
               watermark=mark and mark.isoformat())
    if len(now) < len(new):
        load_bounded_fact(spark, wh, spec, target)


def bounded_fact_query(spark: SparkSession, wh: Warehouse, spec: FeedSpec, target: str) -> StreamingQuery:
    """Starts a load into ``target`` that forgets an id once its date falls behind the watermark.

    Its state stays the size of the late window; an id re-sent with a newer date after that is admitted again.
    """
    return deliveries.follow(spark, wh, "silver", target, lambda: load_bounded_fact(spark, wh, spec, target))


def read_bounded(spark: SparkSession, wh: Warehouse, spec: FeedSpec, target: str) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(storage.ensure_dir(spark, wh.table("silver", target))).select(*spec.names)
