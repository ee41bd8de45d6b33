"""Language of texts, from the weights of their character n-grams.

A text is the share of each n-gram (one to four letters of a word, its edges included) in it,
weighted by how few texts hold that n-gram. A sparse multinomial logistic regression over
these numbers is trained with follow-the-regularised-leader steps under an elastic-net
penalty; a temperature fitted on texts kept apart makes its scores read as chances.

How common an n-gram is gets counted over all texts with a known language; the regression is
fitted on a bounded sample of them. Texts that are null or have no letter get ``und`` and
score 0, and so does every text if no language is known. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.columns import table
from lakeledger.llm.samples import fold

#: Texts that the regression is fitted on, in all; each language gets an equal share.
SAMPLE_ROWS = 2400
UNKNOWN = "und"
FOLDS, HELD_OUT = 5, 0

LONGEST, BUCKETS = 4, 1 << 16
_SLICE = 1 << 18
#: Brings shares to a size that suits the step sizes below.
_SCALE = 64.0


def _letters() -> np.ndarray:
    """Lower-case code point of each letter, a space for all else; the last entry stands for all higher code points."""
    low = [ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x20000)]
    return np.array([*low, 0x20000], np.uint64)


_LETTER = _letters()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, letters and the place before each text, for whole texts of some size together."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or "") <= _SLICE):
            size += len(texts[last] or "")
            last += 1
        part = [t or "" for t in texts[first:last]]
        codes = np.frombuffer((" " + " ".join(part) + " " * LONGEST).encode("utf-32-le"), np.uint32)
        starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part])))
        yield first, _LETTER[np.minimum(codes, 0x20000)], starts
        first = last


def _grams(letters: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and buckets of the n-grams of each length that start before ``size``; none goes beyond a word's edges."""
    is_letter = letters != 32
    inner, value = is_letter[:size], letters[:size]
    for n in range(1, LONGEST + 1):
        if n == 2:
            inner = is_letter[:size] | is_letter[1:size + 1]
        elif n > 2:
            inner = (inner if n > 3 else True) & is_letter[n - 2:n - 2 + size]
        if n > 1:
            value = value * _STEP + letters[n - 1:n - 1 + size]
        at = np.flatnonzero(inner)
        found = (value[at] + np.uint64(n)) * _STEP
        yield at, ((found ^ (found >> np.uint64(29))) * _STEP >> np.uint64(48)).astype(np.int64)


def counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and how often each occurs."""
    for _, letters, starts in _slices(texts):
        grams = list(_grams(letters, int(starts[-1])))
        cuts = [np.searchsorted(at, starts) for at, _ in grams]
        for k in range(len(starts) - 1):
            own = np.concatenate([g[c[k]:c[k + 1]] for (_, g), c in zip(grams, cuts)])
            full = np.bincount(own, minlength=BUCKETS)
            buckets = np.flatnonzero(full)
            yield buckets, full[buckets]


class Model(NamedTuple):
    languages: list[str]
    #: One row for each language: its weight for each bucket, rarity included.
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each language for each text; rows of texts without letters are undefined numbers."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, letters, starts in _slices(texts):
            rows, total = out[first:first + len(starts) - 1], np.zeros(len(starts) - 1)
            for at, grams in _grams(letters, int(starts[-1])):
                cut = np.searchsorted(at, starts)
                total += np.diff(cut)
                some = np.flatnonzero(np.diff(cut))
                if len(some):
                    for k, weight in enumerate(self.weights):
                        rows[some, k] += np.add.reduceat(weight[grams], cut[some], dtype=np.float64)
            rows /= np.maximum(total, 1)[:, None]
            rows[total == 0] = np.nan
        return _softmax((out * _SCALE + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def _rarity(learnable: DataFrame, text: str) -> np.ndarray:
    """Weight of each bucket, from the number of texts that hold it. Tasks send one count for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for buckets, _ in counts(batch.column(0).to_pylist()):
                held[buckets] += 1
                held[-1] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(held[some])], ["bucket", "texts"])

    held = np.zeros(BUCKETS + 1)
    for bucket, texts in learnable.select(text).mapInArrow(run, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts")).collect():
        held[bucket] = texts
    return 1 + np.log((1 + held[-1]) / (1 + held[:-1]))


def _sample(learnable: DataFrame, sizes: dict[str, int], text: str, key: str, language: str, rows: int) -> list[tuple]:
    """Languages, buckets and counts of about ``rows`` texts, chosen by a hash of their ids."""
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows / len(sizes) / n))])
    chosen = learnable.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(language)] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(b.astype(np.uint16).tobytes(), c.astype(np.uint32).tobytes()) for b, c in counts(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(x, pa.binary()) for x in zip(*found))],
                                             ["at", "language", "buckets", "counts"])

    found = chosen.select(F.xxhash64(key, text), language, text).limit(2 * rows).mapInArrow(
        run, "at long, language string, buckets binary, counts binary").collect()
    return [(r[1], np.frombuffer(r[2], np.uint16), np.frombuffer(r[3], np.uint32)) for r in sorted(found) if len(r[2])]


def fit(examples: list[tuple], rarity: np.ndarray, rounds: int = 4, rate: float = 0.5, slow: float = 1.0,
        sparse: float = 0.02, small: float = 0.01) -> Model:
    """Multinomial regression by follow-the-regularised-leader; each fifth example only sets the temperature."""
    languages = sorted({language for language, _, _ in examples})
    known = [(languages.index(language), buckets, _SCALE * rarity[buckets] * n / n.sum()) for language, buckets, n in examples]
    lead, seen = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - sparse, 0) / ((slow + np.sqrt(seen[at])) / rate + small)

    learnt = [x for i, x in enumerate(known) if i % 5] or known
    for turn in range(rounds):
        for i in np.random.default_rng(turn).permutation(len(learnt)):
            language, buckets, values = learnt[i]
            at, x = np.append(buckets, BUCKETS).astype(np.int64), np.append(values, 1.0)
            now = weights(at)
            slope = _softmax(x @ now)
            slope[language] -= 1
            step = x[:, None] * slope
            more = step * step
            lead[at] += step - (np.sqrt(seen[at] + more) - np.sqrt(seen[at])) / rate * now
            seen[at] += more
    found = weights(slice(None))
    apart = known[::5]
    logits = np.array([values @ found[buckets] + found[-1] for _, buckets, values in apart])
    right = (np.arange(len(apart)), [language for language, _, _ in apart])
    tried = np.geomspace(0.05, 20, 60)
    loss = [-np.log(np.maximum(_softmax(logits / t)[right], 1e-12)).mean() for t in tried]
    return Model(languages, (found[:-1] * rarity[:, None]).T.astype(np.float32), found[-1], float(tried[int(np.argmin(loss))]))


def train(docs: DataFrame, usable: Column, text: str = "text", key: str = "doc_id", language: str = "lang",
          rows: int = SAMPLE_ROWS) -> Model | None:
    """Learns from rows where ``usable`` holds and the language is known; None if there are none."""
    learnable = docs.where(usable & F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in learnable.groupBy(language).count().collect()}
    examples = _sample(learnable, sizes, text, key, language, rows) if sizes else []
    return fit(examples, _rarity(learnable, text)) if examples else None


def identify(docs: DataFrame, model: Model | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``lang_pred`` and ``score`` of each text, beside its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model is not None:
                found = model.scores(batch.column(1).to_pylist())
                for i in np.flatnonzero(~np.isnan(found[:, 0])):
                    best = int(found[i].argmax())
                    names[i], scores[i] = model.languages[best], found[i, best]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             [key, "lang_pred", "score"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, rows.select(key, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt without the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify(docs, train(docs, fold("doc_id", FOLDS) != HELD_OUT)).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
