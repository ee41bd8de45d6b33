"""Finding licence phrases and notices in texts by voting along diagonals.

Every pair of neighbouring words of every text is joined to the places where it
stands in the licence templates. A copy of a template votes again and again for
one diagonal (place in the text less place in the template); words that were
added or left out shift it a little, so the votes of neighbouring diagonals are merged. A
span counts if enough different pairs of its template are there, each near its place, so
that a few words written again and again are no copy.

Case of A-Z is ignored. Null and empty texts have no words and no labels.
Repeated rows each get their own result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm import words as W
from lakeledger.llm.columns import table
from lakeledger.streaming.storage import stored

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that grant a licence; a text may hold them with small changes.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

#: A copy of a notice may stray so far from its main diagonal to either side.
DRIFT = 3
#: Share of a notice's word pairs that a copy must have.
COVERAGE = 0.6


def pairs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(words per text, pair hashes, pairs per text)`` of runs of texts."""
    for _, _, found in W.slices(column, W.ALNUM):
        count = np.diff(found.row)
        with np.errstate(over="ignore"):
            both = W.mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:]).astype(np.int64)
        inside = np.ones(len(both), bool)
        inside[found.row[1:-1][(found.row[1:-1] > 0) & (found.row[1:-1] <= len(both))] - 1] = False
        yield count, both[inside], np.maximum(count - 1, 0)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for count, both, per in pairs(batch.column("text")):
            ends = np.concatenate(([0], np.cumsum(per))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(done, len(count)), pa.array(count, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(both))], ["key", "n_words", "pairs"])
            done += len(count)


def templates(spark: SparkSession) -> DataFrame:
    """Each word pair of each template with its place; a fixed table of a few hundred rows."""
    texts = [*PHRASES, *NOTICES]
    rows = []
    for _, both, per in pairs(pa.array(texts)):
        owner = np.repeat(np.arange(len(per)), per)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per)
        rows += [(int(h), int(t), int(p), int(per[t])) for h, t, p in zip(both, owner, place)]
    return spark.createDataFrame(rows, "pair bigint, template int, place int, size int")


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``n_words`` and ``found``, an array of ``(start, template, coverage)``.

    ``template`` counts through ``PHRASES`` and then ``NOTICES``.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()
    hashed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _pairs, f"key {key_type}, n_words bigint, pairs array<bigint>")
    placed = hashed.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "key", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
    # Each text keeps its first row, so that texts without any hit stay.
    hits = stored(placed.join(F.broadcast(templates(spark)), "pair", "left")
                  .where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)).drop("pair"), "licence-hits")
    diagonals = hits.where("template is not null").groupBy("row", "template", (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set("place").alias("places"), F.first("size").alias("size"))
    exact = diagonals.where((F.col("template") < len(PHRASES)) & (F.size("places") == F.col("size"))).select(
        "row", "start", "template", F.lit(1.0).alias("coverage"))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))) / F.col("size")
    own = F.struct("coverage", F.size("places"), -F.col("start"))
    # Of the diagonals around one copy, the one with the most votes of its own stands for it.
    copies = (diagonals.where(F.col("template") >= len(PHRASES)).withColumn("coverage", covered).withColumn("own", own)
              .withColumn("best", F.max("own").over(near)).where((F.col("own") == F.col("best")) & (F.col("coverage") >= COVERAGE))
              .select("row", "start", "template", "coverage"))
    found = exact.unionByName(copies).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "template", "coverage"))).alias("found"))
    texts = hits.groupBy("row").agg(F.first("key").alias(key), F.first("n_words").alias("n_words"))
    return texts.join(found, "row", "left").drop("row")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    names = F.array(*map(F.lit, [*PHRASES.values(), *NOTICES.values()]))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,template:int,coverage:double>>"))
    phrases = F.filter(found, lambda x: x["template"] < len(PHRASES))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: names[x["template"]]))), ",")
    starts = F.transform(phrases, lambda x: x["start"].cast("long"))
    return scan(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["coverage"])), F.lit(0.0)).alias("score"))
