"""Finding near-duplicate documents by their shared word shingles.

Documents are linked if their sets of five-word shingles overlap enough. Short
signatures of the sets find the candidates: the first half of a signature is cut
into chunks, and each chunk is looked up once for every value that may differ in
it. By the pigeonhole principle no pair within the distance is missed. Full sets
then confirm every link.

Documents with equal sets are handled as one. Texts without words are linked
with nothing. Rows without an id stay as they are; repeated rows of one id count
as one document and get the same result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import words as W
from lakeledger.llm.columns import table
from lakeledger.llm.grouping import Bags, Linked, components, in_cells, links_in_cells
from lakeledger.streaming.storage import stored

SHINGLE = 5
#: Signature values of one byte each; the first half is searched, all are compared.
VALUES = 64
CHUNKS, CHUNK = 8, 4
#: With one differing value allowed in each of 8 chunks, pairs are found that differ
#: in up to 15 of 32 values. Sets that share 80 % differ in 6 on average, and in more
#: than 15 less than twice in ten thousand times.
LEAST_PERCENT = 80

_FACTORS = W.mix(np.arange(1001, 1001 + VALUES, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, found in W.slices(column):
        grams, bounds = W.grams(found, SHINGLE)
        for i in range(last - first):
            yield np.unique(grams[bounds[i]:bounds[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest hash under each of ``VALUES`` orders."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for part in np.split(shingles, range(2048, len(shingles), 2048)):
            least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    return (W.mix(least) & np.uint64(0xFF)).astype(np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, one, two, signs = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            size.append(len(shingles))
            with np.errstate(over="ignore"):
                one.append(int(W.mix(shingles).sum(dtype=np.uint64).astype(np.int64)))
                two.append(int(W.mix(~shingles).sum(dtype=np.uint64).astype(np.int64)))
            signs.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
             pa.array(signs, pa.binary())], ["node", "n_shingles", "one", "two", "signature"])


def _chunk_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature under every chunk with one value left out."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        signs = _matrix(batch.column("signature"))
        keys = np.empty((n, CHUNKS * CHUNK), np.uint64)
        for chunk in range(CHUNKS):
            values = signs[:, chunk * CHUNK:(chunk + 1) * CHUNK].astype(np.uint64)
            for free in range(CHUNK):
                key = np.full(n, 1 + chunk * CHUNK + free, np.uint64)
                for k in range(CHUNK):
                    if k != free:
                        key = (key << np.uint64(8)) | values[:, k]
                keys[:, chunk * CHUNK + free] = key
        at = pa.array(np.repeat(np.arange(n), CHUNKS * CHUNK))
        yield pa.RecordBatch.from_arrays(
            [pa.array(W.mix(keys.ravel()).astype(np.int64)), batch.column("node").take(at), batch.column("signature").take(at)],
            ["key", "node", "signature"])


def _matrix(column: pa.Array) -> np.ndarray:
    """Signatures as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), VALUES)


def most_differences(percent: int) -> float:
    """Signature values that may differ: five deviations above what is expected of linked sets."""
    chance = (1 - percent / 100) * 255 / 256
    return VALUES * chance + 5 * np.sqrt(VALUES * chance * (1 - chance))


def _near_signatures(percent: int):
    most = most_differences(percent)

    def compare(rows: pa.RecordBatch) -> Linked:
        signs = _matrix(rows.column("signature"))
        return lambda i, j: np.count_nonzero(signs[i] != signs[j], axis=1) <= most

    return compare


def _similar_sets(percent: int):
    def compare(rows: pa.RecordBatch) -> Linked:
        sets = Bags(rows.column("shingles").to_pylist())

        def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            a, b = sets.size[i], sets.size[j]
            out = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
            maybe = np.flatnonzero(out)
            both = sets.shared(i[maybe], j[maybe])
            out[maybe] = 100 * both >= percent * (a[maybe] + b[maybe] - both)
            return out

        return linked

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("node"),
             pa.array([x.tobytes() for x in shingle_sets(batch.column("text"))], pa.binary())], ["key", "node", "shingles"])


def groups(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = LEAST_PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of each row; the component is its smallest id.

    ``key`` is an integer column. ``percent`` is the least share that the common
    shingles of two linked documents have in all of theirs.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"signatures find sets that share at least {LEAST_PERCENT} %")
    texts = docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "node bigint, n_shingles bigint, one bigint, two bigint, signature binary"), "shingles")
    same = stored(described.where("n_shingles > 0 and node is not null").groupBy("n_shingles", "one", "two").agg(
        F.min("node").alias("first"), F.first("signature").alias("signature")), "same-sets")

    keyed = same.select(F.col("first").alias("node"), "signature").mapInArrow(
        _chunk_keys, "key bigint, node bigint, signature binary")
    maybe = components(links_in_cells(in_cells(keyed), _near_signatures(percent)))

    # Only documents with a candidate partner need their full sets again.
    wanted = maybe.select(F.col("component").alias("key"), "node").hint("shuffle_hash")
    sets = stored(texts.join(wanted, "node").select("key", "node", "text").mapInArrow(
        _sets, "key bigint, node bigint, shingles binary").dropDuplicates(["node"]), "candidate-sets")
    sure = components(links_in_cells(in_cells(sets), _similar_sets(percent)))

    group = same.join(sure, same["first"] == sure["node"], "left").select(
        "n_shingles", "one", "two", F.coalesce("component", "first").alias("component_id"))
    return described.join(group, ["n_shingles", "one", "two"], "left").select(
        F.col("node").alias(key), "n_shingles",
        F.when(F.col("node").isNotNull(), F.coalesce("component_id", "node")).alias("component_id"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that repeat a document of a smaller id."""
    found = groups(docs, text, key, percent)
    repeats = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_repeat")).distinct()
    return docs.join(repeats.hint("shuffle_hash"), F.col(key) == F.col("_repeat"), "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with links from 85 % on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return groups(docs, percent=85).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
