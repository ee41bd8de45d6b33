"""Deliveries: what landed on one day, numbered in the order in which loads apply them.

Raw ingest writes the rows of each delivery into a folder of its own. :func:`announce` then
numbers the new ones, day by day, in small files that later layers follow as a stream. Each load
asks its own table which numbers it lacks and applies them together, with the number
in every row: a backlog gives the same tables as one run for each delivery, and a replayed
or repeated run finds nothing to do.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.spec import DELIVERY, FeedSpec
from lakeledger.streaming import storage
from lakeledger.streaming.bronze import LANDED_ON, raw_schema
from lakeledger.streaming.storage import Warehouse

#: How rows carry the number of their delivery; a reader of results finds its day in :func:`days`.
NUMBER_DDL = f"{DELIVERY} long"


@dataclass(frozen=True)
class Delivery:
    number: int
    day: str
    #: Raw folders of each feed, below the feed's raw table.
    raw: dict[str, list[str]]


def announced(spark: SparkSession, wh: Warehouse, after: int = -1) -> list[Delivery]:
    """Deliveries with a number above ``after``, in order. One small record each, however large they are."""
    folder = f"{wh.state}/deliveries"
    names = [n for n in storage.list_names(spark, folder) if n.endswith(".json") and int(n.split(".")[0]) > after]
    return [Delivery(**json.loads(line)) for n in names for line in storage.read_text(spark, f"{folder}/{n}").splitlines()
            if json.loads(line)["number"] > after]


def announce(spark: SparkSession, wh: Warehouse, specs: tuple[FeedSpec, ...]) -> list[Delivery]:
    """Numbers the deliveries that raw ingest added since the last call, oldest day first."""
    old = announced(spark, wh)
    known = {(feed, folder) for d in old for feed, folders in d.raw.items() for folder in folders}
    new: dict[str, dict[str, list[str]]] = {}
    for spec in specs:
        for path in storage.glob(spark, f"{wh.raw(spec)}/batch=*/{LANDED_ON}=*"):
            folder = "/".join(path.rstrip("/").split("/")[-2:])
            if (spec.feed, folder) not in known:
                new.setdefault(folder.split("=")[-1], {}).setdefault(spec.feed, []).append(folder)
    first = old[-1].number + 1 if old else 0
    made = [Delivery(first + i, day, raw) for i, (day, raw) in enumerate(sorted(new.items()))]
    if made:
        storage.write_text(spark, f"{wh.state}/deliveries/{made[-1].number:010d}.json",
                           "\n".join(json.dumps(vars(d)) for d in made))
    return made


def days(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The day of each delivery number."""
    return spark.createDataFrame([(d.number, d.day) for d in announced(spark, wh)], f"{NUMBER_DDL}, day string").withColumn(
        "day", F.col("day").cast("date"))


def raw_rows(spark: SparkSession, wh: Warehouse, spec: FeedSpec, wanted: list[Delivery]) -> DataFrame:
    """Raw rows of some deliveries with their number."""
    folders = {folder: d.number for d in wanted for folder in d.raw.get(spec.feed, [])}
    numbers = F.create_map(*[F.lit(x) for pair in folders.items() for x in pair])
    place = F.concat(F.lit("batch="), F.col("batch").cast("string"), F.lit(f"/{LANDED_ON}="), F.col(LANDED_ON).cast("string"))
    return (spark.read.schema(raw_schema(spec.text_columns)).option("basePath", wh.raw(spec))
            .parquet(*[f"{wh.raw(spec)}/{f}" for f in folders])
            .withColumn(DELIVERY, numbers[place].cast("long")))


def follow(spark: SparkSession, wh: Warehouse, layer: str, name: str, load: Callable[[], None]) -> StreamingQuery:
    """Runs ``load`` when deliveries were announced since the last run, and stops."""
    return (
        spark.readStream.schema("number long").json(storage.ensure_dir(spark, f"{wh.state}/deliveries"))
        .writeStream.foreachBatch(lambda batch, number: load())
        .option("checkpointLocation", wh.checkpoint(layer, name))
        .trigger(availableNow=True).queryName(f"{layer}_{name}").start()
    )
