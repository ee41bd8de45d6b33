"""Finding and removing documents that hold passages of a benchmark.

Each task builds suffix arrays over its share of the corpus, and every suffix of
every benchmark item is looked up in them by binary search, which gives the
longest verbatim matches and their places. Words outside the benchmark's
vocabulary end any match, so the arrays leave out stretches that are too short
between two such words; no match is lost by that.

Words are runs of letters, digits and characters beyond ASCII; case of A-Z is
ignored. Null and empty texts and items have no words and match nothing. An item
without an id marks words but is not listed. Repeated rows each get their own
result; an empty benchmark leaves all texts clean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm import words as W
from lakeledger.llm.columns import table

#: A match needs so many words in a row, or all words of a shorter item.
WINDOW = 13
#: Benchmarks are searched in blocks of at most about so many characters.
BLOCK_CHARS = 32_000_000

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.LongType())),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.LongType()),
])


class Suffixes(NamedTuple):
    """All benchmark suffixes that are long enough to match."""

    vocabulary: np.ndarray
    #: Word numbers of all items; 0 ends an item.
    words: np.ndarray
    start: np.ndarray
    left: np.ndarray
    least: np.ndarray
    item: np.ndarray
    names: list[str | None]


def benchmark_suffixes(names: list[str | None], texts: list[str | None], window: int = WINDOW) -> Suffixes:
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for _, _, found in W.slices(pa.array(texts, pa.string()), W.ALNUM):
        hashes.append(found.hashes)
        sizes.append(np.diff(found.row))
    size = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
    item = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(item)) + item  # one free word after each item
    words = np.zeros(len(item) + len(size) + 1, np.int64)
    words[place] = number + 1
    left = np.repeat(np.cumsum(size), size) - np.arange(len(item))
    least = np.minimum(size, window)[item]
    fits = left >= least
    return Suffixes(vocabulary, words, place[fits], left[fits], least[fits], item[fits], names)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` ordered by what follows them, up to ``depth`` words at least."""
    rank, known = words, 1
    while known < depth:
        after = np.zeros(len(words), np.int64)
        after[:-known] = rank[known:] + 1
        values, rank = np.unique(rank * (len(words) + int(words.max()) + 2) + after, return_inverse=True)
        if len(values) == len(words):
            break
        known *= 2
    return np.argsort(rank, kind="stable")


def common(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a[at]`` and ``b[bt]`` on are the same, up to ``most``."""
    same, open_ = np.zeros(len(at), np.int64), np.flatnonzero(most > 0)
    while len(open_):
        k = same[open_]
        x = np.minimum(at[open_] + k, len(a) - 1)
        open_ = open_[a[x] == b[bt[open_] + k]]
        same[open_] += 1
        open_ = open_[same[open_] < most[open_]]
    return same


def bound(words: np.ndarray, order: np.ndarray, tests: Suffixes, past_equal: bool) -> np.ndarray:
    """Binary search of all test suffixes at once, by their first ``least`` words."""
    low, high = np.zeros(len(tests.start), np.int64), np.full(len(tests.start), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, test, most = order[middle], tests.start[open_], tests.least[open_]
        same = common(words, at, tests.words, test, most)
        whole = same == most
        k = np.minimum(same, most - 1)
        before = words[np.minimum(at + k, len(words) - 1)] < tests.words[test + k]
        right = np.where(whole, past_equal, before)
        low[open_] = np.where(right, middle + 1, low[open_])
        high[open_] = np.where(right, high[open_], middle)
    return low


class Matches(NamedTuple):
    """Verbatim matches: text, first word in it, words, benchmark item."""

    text: np.ndarray
    word: np.ndarray
    length: np.ndarray
    item: np.ndarray


def find(column: pa.Array, tests: Suffixes) -> tuple[np.ndarray, Matches]:
    """Words per text, and all longest matches from each test suffix on."""
    counts, numbers, texts, places = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    least = int(tests.least.min()) if len(tests.least) else 0
    maybe = np.zeros(1 << 16, bool)
    maybe[(tests.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    for first, last, found in W.slices(column, W.ALNUM):
        counts.append(np.diff(found.row))
        if not least:
            continue
        at = np.flatnonzero(maybe[(found.hashes & np.uint64(0xFFFF)).astype(np.int64)])
        number = np.minimum(np.searchsorted(tests.vocabulary, found.hashes[at]), len(tests.vocabulary) - 1)
        known = tests.vocabulary[number] == found.hashes[at]
        at, number = at[known], number[known]
        text = np.searchsorted(found.row, at, side="right") - 1
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 1) | (np.diff(text) != 0)
        run = np.cumsum(fresh) - 1
        long = np.bincount(run, minlength=1)[run] >= least if len(run) else np.zeros(0, bool)
        at, number, text, run = at[long], number[long], text[long], run[long]
        ends = np.flatnonzero(np.diff(run, append=-1)) + 1 if len(run) else np.zeros(0, np.int64)
        numbers.append(np.insert(number + 1, ends, 0))
        texts.append(np.insert(text + first, ends, -1))
        places.append(np.insert(at - found.row[text], ends, -1))
    count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    words, text, place = map(np.concatenate, (numbers, texts, places))
    if not len(words):
        return count, Matches(*(np.zeros(0, np.int64),) * 4)
    order = suffix_array(words, int(tests.least.max()))
    low, high = bound(words, order, tests, False), bound(words, order, tests, True)
    test = np.repeat(np.arange(len(low)), high - low)
    at = order[np.arange(len(test)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[test]]
    length = common(words, at, tests.words, tests.start[test], tests.left[test])
    return count, Matches(text[at], place[at], length, tests.item[test])


def lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """``n`` lists of ``values``, whose ``owner`` numbers ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _searcher(tests, text: str, keep_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.num_rows
            count, found = find(batch.column(text), tests.value)
            before = np.concatenate(([0], np.cumsum(count)))
            edge = np.zeros(before[-1] + 1, np.int32)
            start = before[found.text] + found.word
            np.add.at(edge, start, 1)
            np.add.at(edge, start + found.length, -1)
            hit = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
            of = np.searchsorted(before, hit, side="right") - 1
            longest = np.zeros(n, np.int64)
            np.maximum.at(longest, found.text, found.length)
            both = np.unique(np.stack((found.text, found.item)), axis=1)
            result = pa.StructArray.from_arrays([
                pa.array(count, pa.int64()), lists(of, pa.array(hit - before[of], pa.int64()), n),
                lists(both[0], pa.array([tests.value.names[i] for i in both[1]], pa.string()), n),
                pa.array(longest)], names=FOUND.names)
            kept = [c for c in batch.schema.names if keep_text or c != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), result], [*kept, "_found"])

    return search


def search(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
           item_text: str = "text", keep_text: bool = True, window: int = WINDOW) -> DataFrame:
    """Adds to each row ``n_words``, ``hit_words`` (places), ``hit_items`` and ``longest_match``.

    Columns of these names are replaced. The benchmark is searched in blocks of
    bounded size, one pass after another over the texts.
    """
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    docs = docs.drop(*(c for c in FOUND.names if c != text))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        tests = docs.sparkSession.sparkContext.broadcast(
            benchmark_suffixes([r["name"] for r in rows], [r["text"] for r in rows], window))
        keep = keep_text or block + 1 < blocks
        schema = T.StructType([*(f for f in docs.schema if keep or f.name != text), T.StructField("_found", FOUND)])
        docs = docs.mapInArrow(_searcher(tests, text, keep), schema)
        new = {c: F.col(f"_found.{c}") for c in FOUND.names}
        new["hit_items"] = F.array_compact("_found.hit_items")
        if block:
            new |= {c: F.array_union(c, new[c]) for c in ("hit_words", "hit_items")}
            new["longest_match"] = F.greatest("longest_match", new["longest_match"])
        docs = docs.withColumns(new).drop("_found")
    return docs


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of the text or more."""
    hits = F.size("hit_words")
    return (hits > 0) & (20 * hits >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose texts are not contaminated, with their own columns."""
    own = docs.withColumn("_row", F.struct("*")).select("_row", F.col("text").alias("_text"))
    return search(own, benchmark, text="_text", keep_text=False).where(~contaminated()).select("_row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = search(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"),
                   keep_text=False)
    items = F.array_sort(F.array_distinct("hit_items"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        "longest_match")
