"""A text quality classifier that learns from good texts and unlabelled ones.

Only texts known to be good are trusted; all others are a mix of good and bad in
a proportion that is estimated beforehand. The network minimises the
non-negative unbiased risk: what the mix loses as "bad", less the share of that
loss which its good texts account for, must not fall below zero.

Inputs describe the shape of a text: its characters, words, lines and
repetitions. Null and empty texts are scored like any other. Repeated rows get
the same score; without good examples every score is the class prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import words as W
from lakeledger.llm.columns import table
from lakeledger.llm.samples import fold, sample_keys

#: Rows that the classifier is fitted on, at most.
GOOD_ROWS, MIXED_ROWS = 3000, 6000
FOLDS, HELD_OUT = 4, 2
CUT = 0.7

_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def _byte_classes() -> np.ndarray:
    """Small letters, capitals, digits, spaces, line feeds, characters beyond ASCII, others, each mark."""
    out = np.full(256, 6)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), [32], [10], range(128, 256))):
        out[list(members)] = number
    out[_MARKS] = 7 + np.arange(len(_MARKS))
    return out


_CLASS = _byte_classes()
FEATURES = 7 + len(_MARKS) + 6


def _repeated(values: np.ndarray) -> float:
    """Share of values that occurred before."""
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each text."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for first, last, found in W.slices(column):
        grams, bounds = W.grams(found, 5)
        for k in range(last - first):
            part = found.data[found.bounds[k]:found.bounds[k + 1]]
            words = found.hashes[found.row[k]:found.row[k + 1]]
            row, n = out[first + k], max(len(words), 1)
            # How many of each kind of character stand beside an average word.
            row[:-6] = np.log1p(np.bincount(_CLASS[part], minlength=FEATURES - 6) / n)
            row[-6:] = (np.log1p(len(words)), np.log1p(len(part) / n), _repeated(words) / np.log1p(n),
                        np.count_nonzero(words[1:] == words[:-1]) / n, _repeated(grams[bounds[k]:bounds[k + 1]]),
                        len(words) < 20)
    return out


class Model(NamedTuple):
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_forward(self.weights, (rows - self.mean) / self.scale)[1]))


def _forward(weights: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(rows @ weights[0] + weights[1])
    return hidden, np.clip(hidden @ weights[2] + weights[3], -30, 30)


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int = 24, steps: int = 600, rate: float = 0.01,
        decay: float = 1e-3) -> Model:
    """Minimises the non-negative risk of good and mixed rows by full-batch steps."""
    every = np.concatenate((good, mixed)).astype(np.float64)
    mean, scale = every.mean(0), every.std(0) + 1e-3
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, hidden)), np.zeros(hidden),
               rng.normal(0, 1 / np.sqrt(hidden), hidden), np.full(1, np.log(prior / (1 - prior)))]
    rows = (every - mean) / scale
    is_good = np.arange(len(rows)) < len(good)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner, logit = _forward(weights, rows)
        chance = 1 / (1 + np.exp(-logit))
        as_bad = np.logaddexp(0, logit)
        rest = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
        # Slopes of the loss as "bad" in the mix without its good part, then as "good" for good rows.
        slope = np.where(is_good, -prior / len(good), 1 / len(mixed)) * chance
        slope = slope + is_good * prior / len(good) * (chance - 1) if rest >= 0 else -slope
        back = slope[:, None] * weights[2] * (1 - inner ** 2)
        slopes = [rows.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)]
        for k, g in enumerate(slopes):
            g = g + decay * weights[k] * (k % 2 == 0)
            first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, weights)


def _feature_rows(docs: DataFrame, keys: list[int], text: str, key: str) -> np.ndarray:
    """Features of the texts with the given ids; their number is bounded by the caller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())], ["row"])

    if not keys:
        return np.zeros((0, FEATURES), np.float32)
    chosen = docs.where(F.col(key).isin(keys)).select(F.col(text).alias("text")).mapInArrow(run, "row binary").collect()
    return np.frombuffer(b"".join(sorted(bytes(r[0]) for r in chosen)), np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", key: str = "doc_id",
          label: str = "quality", good_rows: int = GOOD_ROWS, mixed_rows: int = MIXED_ROWS) -> Model | float:
    """Fits on rows where ``usable`` (a condition on ``key``) holds; the prior alone if there is nothing to learn."""
    known = labels.where(usable & F.col(label).isNotNull())
    # The share of good texts among those that were judged stands for their share in the mix.
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = min(max(share if share is not None else 0.5, 0.05), 0.95)
    good = _feature_rows(docs, sample_keys(known.where(F.col(label) == 1), key, good_rows), text, key)
    mixed = _feature_rows(docs, sample_keys(docs.where(usable), key, mixed_rows), text, key)
    return fit(good, mixed, prior) if len(good) and len(mixed) else prior


def score(docs: DataFrame, model: Model | float, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``score``, the chance that a text is good, to each row, replacing a column of that name."""
    docs = docs.drop(*({"score"} - {text}))
    kept = [c for c in docs.columns if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (model.score(features(batch.column(text))) if isinstance(model, Model)
                     else np.full(batch.num_rows, model))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.float64())], [*kept, "score"])

    return docs.mapInArrow(run, docs.select(*kept, F.lit(0.0).alias("score")).schema)


def trained_on(docs: DataFrame, labels: DataFrame) -> Model | float:
    """The model for ``docs``, without a look at the labels of held-out rows."""
    return train(docs, labels, fold("doc_id", FOLDS) != HELD_OUT)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score(docs, trained_on(docs, table(spark, folder, "labels")), keep_text=False).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
