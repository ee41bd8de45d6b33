"""Grouping similar rows without comparing or emitting all pairs of a group.

Rows that might be alike share a *cell*. Inside a cell only a spanning forest of
the links is kept: a row that is linked once is not compared again from its
group, so a group of n rows gives n - 1 links. Cells that would grow with the
data are cut into blocks that are compared two by two in different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import mix, starts_of_runs
from lakeledger.streaming.storage import stored

#: Rows of one key that one task compares; larger keys are cut into blocks of half of it.
CELL_ROWS = 4096
#: Share of rows looked at to find keys that need cutting, as 1 / n.
LOOK = 32
#: So many cut keys at most are sent to all executors; more are joined by shuffle.
SENT_KEYS = 100_000
#: Values of compared rows that are held at once.
PORTION = 1 << 20

#: Given row numbers i and j, which of those pairs are linked.
Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def looked_at(nodes: DataFrame, node: str = "node") -> DataFrame:
    """The rows whose keys are counted to find those that need cutting."""
    return nodes.where(F.pmod(F.xxhash64(node, F.lit(1)), F.lit(LOOK)) == 0)


def in_cells(members: DataFrame, some: DataFrame | None = None) -> DataFrame:
    """Replaces ``key`` by ``cell`` so that any two rows of a key share a cell of bounded size.

    Needs columns ``key`` and ``node`` (bigint). How keys are cut changes which
    task compares two rows, never whether they are compared. ``some`` are the members
    that :func:`looked_at` picks, if the caller can make them without making all.
    """
    seen = ((looked_at(members) if some is None else some).groupBy("key").count()
            .where(F.col("count") > CELL_ROWS // LOOK)
            .select("key", F.ceil(F.col("count") * LOOK * 2 / CELL_ROWS).cast("int").alias("blocks")))
    large = seen.take(SENT_KEYS + 1)
    if not large:
        return members.withColumnRenamed("key", "cell")
    if len(large) <= SENT_KEYS:
        seen = F.broadcast(members.sparkSession.createDataFrame([tuple(r) for r in large], seen.schema))
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    return (members.join(seen, "key", "left")
            .withColumn("cell", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(meets)))
            .drop("key", "blocks"))


class Bags:
    """Rows of hashes that are compared by how many they have in common."""

    def __init__(self, rows: list[bytes], kind: type = np.uint64) -> None:
        parts = [np.frombuffer(x, kind) for x in rows]
        self.size = np.array([len(x) for x in parts], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.hashes = np.concatenate(parts)
        names, number = np.unique(self.hashes, return_inverse=True)
        self._names = max(len(names), 1)
        # Each row's hashes by number, with the row before the number: sorted as a whole.
        self._held = np.sort(np.repeat(np.arange(len(parts)), self.size) * self._names + number)

    def row(self, k: int) -> np.ndarray:
        return self.hashes[self.begin[k]:self.begin[k] + self.size[k]]

    def shared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair, how many hashes of row j occur in row i; no row may be empty."""
        out = np.zeros(len(i), np.int64)
        for some in in_portions(self.size[j]):
            size = self.size[j[some]]
            wanted = self._held[places(self.begin[j[some]], size)] + np.repeat((i[some] - j[some]) * self._names, size)
            at = np.minimum(np.searchsorted(self._held, wanted), len(self._held) - 1)
            out[some] = np.add.reduceat(self._held[at] == wanted, np.cumsum(size) - size, dtype=np.int64)
        return out


def in_portions(size: np.ndarray) -> Iterator[slice]:
    """Runs of rows that hold about ``PORTION`` values together, or one larger row."""
    total, first = np.cumsum(size), 0
    while first < len(size):
        last = int(np.searchsorted(total, (total[first - 1] if first else 0) + PORTION, side="right"))
        yield slice(first, max(last, first + 1))
        first = max(last, first + 1)


def places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, one row after another."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


def spanning_links(cell: np.ndarray, linked: Linked) -> tuple[np.ndarray, np.ndarray]:
    """Links (row numbers) that connect what ``linked`` connects within runs of equal cells.

    All cells go on together. In each, one row at a time, a linked one if there is any, is
    compared with the rows that no link has reached.
    """
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    run = np.cumsum(np.append(False, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
    rest, reached = np.arange(len(cell)), np.zeros(len(cell), bool)
    while len(rest):
        first = starts_of_runs(run[rest])
        size = np.append(first[1:], len(rest)) - first
        at = np.minimum.reduceat(np.arange(len(rest)) + np.where(reached[rest], 0, len(rest)), first) % len(rest)
        free = ~reached[rest]
        free[at] = False
        i, j = np.repeat(rest[at], size)[free], rest[free]
        hit = linked(i, j)
        left.append(i[hit])
        right.append(j[hit])
        reached[j[hit]] = True
        free[free] = ~hit
        # A cell is done when it has no free row left, or only one and none to compare it with.
        free_rows = np.add.reduceat(free, first, dtype=np.int64)
        keep = np.repeat((free_rows > 0) & (size > 2), size)
        keep[at] = False
        rest = rest[keep]
    return np.concatenate(left), np.concatenate(right)


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, cell, node)`` of whole cells, without rows that are alone in theirs."""

    def whole_cells() -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            cell = rows.column("cell").to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if cut:
                yield rows.slice(0, cut)
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield rest

    for rows in whole_cells():
        cell = rows.column("cell").to_numpy(zero_copy_only=False)
        same = cell[1:] == cell[:-1]
        shared = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
        if len(shared):
            rows = rows.take(pa.array(shared))
            yield rows, cell[shared], rows.column("node").to_numpy(zero_copy_only=False)


def links_in_cells(members: DataFrame, compare: Callable[[pa.RecordBatch], Linked]) -> DataFrame:
    """Distinct links ``(a, b)``, a > b, of nodes that share a cell and that ``compare`` links."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell, node in _shared_cells(batches):
            i, j = spanning_links(cell, compare(rows))
            a, b = np.maximum(node[i], node[j]), np.minimum(node[i], node[j])
            pair = np.unique(np.stack((a[a != b], b[a != b])), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])

    return (members.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a bigint, b bigint").distinct())


def connected(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest row that the links between i and j reach."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], least)
        np.minimum.at(new, label[j], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def groups_in_cells(members: DataFrame, compare: Callable[[pa.RecordBatch], Linked]) -> DataFrame:
    """Distinct ``(key, node)``: the nodes that ``compare`` connects inside a cell.

    Unlike components over all cells, such a group never outgrows its cell. The
    same nodes have the same key in every cell, so most repeats fall away.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cell, node in _shared_cells(batches):
            label = connected(len(cell), *spanning_links(cell, compare(rows)))
            label, node = np.unique(np.stack((label, node)), axis=1)
            first = np.flatnonzero(np.diff(label, prepend=-1))
            size = np.diff(first, append=len(label))
            with np.errstate(over="ignore"):
                key = mix(np.add.reduceat(mix(node.view(np.uint64)), first) + size.astype(np.uint64))
            several = np.repeat(size > 1, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(key, size)[several].view(np.int64)), pa.array(node[several])], ["key", "node"])

    return (members.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(group, "key bigint, node bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each linked node reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. A chain of
    n links takes a number of rounds that grows with log n.
    """
    links = stored(links.select("a", "b").where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(moved.unionByName(least.withColumnRenamed("m", "b")).where("a > b").distinct(), "links")
