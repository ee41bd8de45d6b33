"""Whitening of embeddings by exactly computed principal components.

Vectors are put on a grid of whole numbers, so that their scatter matrix is a matrix
of integers, summed without rounding however many rows there are. Its eigenvalues and
vectors come from :mod:`lakeledger.llm.characteristic`. Every distinct vector counts
once in the fit, whatever the number of its copies.

Rows whose vector is null or holds null, infinite or undefined entries are left out, and
so are vectors of another length than the most frequent one. Directions without any
spread have no whitened value: a table of fewer than two distinct vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import characteristic
from lakeledger.llm.columns import table

#: Grid steps per unit of an embedding's entries.
GRID = 256
COMPONENTS = 4
#: Sums of squares below this are exact in doubles.
_EXACT = 2.0 ** 53
_DIGIT = 32


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """Usable rows, with ``vector`` as whole grid steps."""
    usable = F.forall(vector, lambda c: F.coalesce((c == c) & ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.where(F.col(vector).isNotNull() & usable & (F.size(vector) > 0)).withColumn(
        vector, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _products(x: np.ndarray) -> np.ndarray:
    """``[1 x]`` transposed times ``[1 x]``, exactly: row count, sums and sums of products."""
    x = np.hstack((np.ones((len(x), 1), np.int64), x))
    if float(np.abs(x).max()) ** 2 * len(x) < _EXACT:
        real = x.astype(np.float64)
        return (real.T @ real).astype(np.int64).astype(object)
    return x.astype(object).T @ x.astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products summed over a task, cut into digits that add up without overflow."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        values, lengths = _matrix(batch.column(0))
        which = np.repeat(lengths, lengths)
        for size in np.unique(lengths):
            total[size] = total.get(size, 0) + _products(values[which == size].reshape(-1, size))
    for size, sums in total.items():
        left = sums[np.triu_indices(size + 1)]
        cell, place = np.arange(len(left)), 0
        while len(left):
            # The rest of a negative number stays -1 for ever: it is then its own last digit.
            last = (left >= -1) & (left <= 0) | (place == 8)
            digit = np.where(last, left, left % (1 << _DIGIT)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "size": np.full(len(left), size, np.int32), "cell": cell.astype(np.int32),
                "place": np.full(len(left), place, np.int32), "digit": digit})
            cell, left, place = cell[~last], left[~last] >> _DIGIT, place + 1


class Whitening(NamedTuple):
    """What a fit found: row count, sums, components (one in each row) and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(grid: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Fits on the distinct vectors of ``grid``; None if they have no spread."""
    digits = (grid.select(vector).distinct().mapInArrow(_sums, "size int, cell int, place int, digit long")
              .groupBy("size", "cell", "place").agg(F.sum("digit").alias("digit")))
    found: dict[int, dict[int, int]] = {}
    # As many rows as a scatter matrix has entries, however many vectors there are.
    for size, cell, place, digit in digits.collect():
        cells = found.setdefault(size, {})
        cells[cell] = cells.get(cell, 0) + (digit << _DIGIT * place)
    if not found:
        return None
    size = max(found, key=lambda s: (found[s][0], s))
    products = np.zeros((size + 1, size + 1), object)
    for cell, (i, j) in enumerate(zip(*np.triu_indices(size + 1))):
        products[i, j] = products[j, i] = found[size].get(cell, 0)
    n, sums = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)
    roots, vectors = characteristic.leading_pairs(scatter.tolist(), components)
    if not roots:
        return None
    with localcontext() as context:
        context.prec = characteristic.SPARE_DIGITS
        variances = np.array([float(r / n / n) for r in roots])
        explained = np.array([float(r / int(np.trace(scatter))) for r in roots])
    kept = np.array([[float(a) for a in v] for v in vectors])
    spread = kept @ (scatter / (n * n)).astype(float) @ kept.T / np.sqrt(np.outer(variances, variances))
    return Whitening(n, [int(s) for s in sums], kept, variances, explained,
                     float(np.abs(spread - np.eye(len(roots))).max()))


def whiten(grid: DataFrame, model: Whitening | None, key: str, vector: str) -> DataFrame:
    """One row for each vector and component.

    ``deviation`` is the squared distance from the mean in exact whole numbers, ``n`` times
    enlarged before squaring; it is null where that passes the range of a long.
    """
    schema = f"{key} {grid.schema[key].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    if model is None:
        return grid.sparkSession.createDataFrame([], schema)
    count, size = len(model.variances), len(model.sums)
    mean = np.array([s / model.n for s in model.sums])
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T
    squared = sum(s * s for s in model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact_sums = np.array(model.sums, object)
        for batch in batches:
            values, lengths = _matrix(batch.column(1))
            x, keys = values.reshape(-1, size), batch.column(0)
            small = float(np.abs(x).max(initial=1)) * max(map(abs, [*model.sums, size])) * size < _EXACT
            wide = x if small else x.astype(object)
            own, crossed = (wide * wide).sum(1), wide @ (exact_sums.astype(np.int64) if small else exact_sums)
            apart = [model.n * (model.n * int(a) - 2 * int(b)) + squared for a, b in zip(own, crossed)]
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.n, np.int64)),
                pa.array([a if a < 1 << 63 else None for a in apart], pa.int64()).take(pa.array(rows)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(rows), model.identity_error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.where(F.size(vector) == size).select(key, vector).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the leading components of all distinct ones."""
    grid = on_grid(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return whiten(grid, fit(grid, "embedding"), "vec_id", "embedding")
