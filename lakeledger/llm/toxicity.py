"""A toxicity classifier that reads texts in overlapping windows of words.

Each word enters as what its spelling (runs of four bytes) and the word itself
say for or against toxicity, weighed on a labelled sample. A bidirectional gated
recurrent network with attention over its states scores every window; a text
gets the score of its worst one.

Case of A-Z is ignored. Texts without words, null ones included, score 0.
Repeated rows get the same score. Without examples of both kinds all score 0.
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

#: Rows of either kind that the classifier is fitted on, at most, and their longest text.
TOXIC_ROWS, CLEAN_ROWS, SAMPLE_CHARS = 1500, 3000, 20_000
FOLDS, HELD_OUT = 3, 1
CUT = 0.7

WINDOW, STRIDE = 24, 12
BUCKETS = 1 << 18
INPUTS, STATES = 5, 8


class Spelled(NamedTuple):
    """Distinct words of some texts, and for each word in order which one it is."""

    word: np.ndarray
    #: Buckets of the runs of four bytes in each distinct word, and their bounds.
    runs: np.ndarray
    bounds: np.ndarray
    length: np.ndarray
    which: np.ndarray


def spell(found: W.Words) -> Spelled:
    hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    start, length = found.start[first], (found.end - found.start)[first]
    count = np.maximum(length - 3, 1)
    bounds = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], count)
    left = np.repeat(start + length, count) - at
    folded = W.fold_case(np.append(found.data, np.zeros(4, np.uint8)))
    run = np.zeros(len(at), np.uint64)
    for k in range(4):
        run = run << np.uint64(8) | np.where(k < left, folded[at + k], 0).astype(np.uint64)
    bucket = lambda x: (W.mix(x) % np.uint64(BUCKETS)).astype(np.int64)
    return Spelled(bucket(hashes), bucket(run), bounds, length, which)


class Network(NamedTuple):
    """Weights: inputs and states to gates in both directions, attention, output."""

    inputs: list[np.ndarray]
    states: list[np.ndarray]
    attention: np.ndarray
    output: np.ndarray
    shift: np.ndarray


class Model(NamedTuple):
    of_word: np.ndarray
    of_run: np.ndarray
    network: Network

    def inputs(self, spelled: Spelled) -> np.ndarray:
        return word_inputs(self.of_word, self.of_run, spelled)


def word_inputs(of_word: np.ndarray, of_run: np.ndarray, spelled: Spelled) -> np.ndarray:
    """Input row of each distinct word, and a last one for places beyond a text."""
    out = np.zeros((len(spelled.word) + 1, INPUTS), np.float32)
    if len(spelled.word):
        runs = of_run[spelled.runs]
        out[:-1, 0] = 1
        out[:-1, 1] = of_word[spelled.word]
        out[:-1, 2] = np.maximum.reduceat(runs, spelled.bounds[:-1])
        out[:-1, 3] = np.add.reduceat(runs, spelled.bounds[:-1]) / np.diff(spelled.bounds)
        out[:-1, 4] = np.log(spelled.length) / 3
    return out


def windows(row: np.ndarray, which: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text of each window, distinct word at each of its places)``; ``none`` beyond a text."""
    size = np.diff(row)
    count = np.where(size > 0, np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(size)), count)
    start = row[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    return text, np.where(at < row[text + 1][:, None], np.append(which, none)[np.minimum(at, len(which))], none)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(net: Network, gates: list[np.ndarray], places: np.ndarray, none: int, keep: bool = False):
    """States after each word in both directions; with ``keep``, also what the slopes need."""
    n = len(places)
    states, steps = np.zeros((WINDOW, n, 2 * STATES), np.float32), []
    for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        state = np.zeros((n, STATES), np.float32)
        for t in order:
            given, own = gates[way][places[:, t]], state @ net.states[way]
            both = _sigmoid(given[:, :2 * STATES] + own[:, :2 * STATES])
            hold, reset = both[:, :STATES], both[:, STATES:]
            new = np.tanh(given[:, 2 * STATES:] + reset * own[:, 2 * STATES:])
            inside = (places[:, t] != none)[:, None]
            if keep:
                steps.append((way, t, state, hold, reset, new, own[:, 2 * STATES:], inside))
            state = np.where(inside, new + hold * (state - new), state)
            states[t, :, way * STATES:(way + 1) * STATES] = state
    return states, steps


def _attend(net: Network, states: np.ndarray, places: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the states, the pooled state, and the window's logit."""
    weight = np.where(places.T != none, states @ net.attention, -np.inf)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tns->ns", weight, states)
    return weight, pooled, pooled @ net.output + net.shift


def window_logits(net: Network, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
    none = len(inputs) - 1
    states, _ = _read(net, [inputs @ w for w in net.inputs], places, none)
    return _attend(net, states, places, none)[2]


def slopes(net: Network, inputs: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> tuple[float, Network]:
    """Mean logistic loss of windows and its slope by every weight."""
    none = len(inputs) - 1
    states, steps = _read(net, [inputs @ w for w in net.inputs], places, none, keep=True)
    weight, pooled, logit = _attend(net, states, places, none)
    by_logit = (_sigmoid(logit) - toxic) / len(toxic)
    by_pooled = by_logit[:, None] * net.output
    by_weight = np.einsum("tns,ns->tn", states, by_pooled)
    by_weight = weight * (by_weight - (weight * by_weight).sum(axis=0))
    by_states = weight[:, :, None] * by_pooled + by_weight[:, :, None] * net.attention
    out = Network([np.zeros_like(w) for w in net.inputs], [np.zeros_like(w) for w in net.states],
                  np.einsum("tn,tns->s", by_weight, states), pooled.T @ by_logit, by_logit.sum(keepdims=True))
    after = [np.zeros((len(places), STATES))] * 2
    for way, t, state, hold, reset, new, own, inside in reversed(steps):
        total = after[way] + by_states[t, :, way * STATES:(way + 1) * STATES]
        here = total * inside
        by_new = here * (1 - hold) * (1 - new ** 2)
        by_hold = here * (state - new) * hold * (1 - hold)
        by_reset = by_new * own * reset * (1 - reset)
        by_own = np.concatenate((by_hold, by_reset, by_new * reset), axis=1)
        out.states[way][:] += state.T @ by_own
        out.inputs[way][:] += inputs[places[:, t]].T @ np.concatenate((by_hold, by_reset, by_new), axis=1)
        after[way] = total * ~inside + here * hold + by_own @ net.states[way].T
    return float(np.mean(np.logaddexp(0, logit) - toxic * logit)), out


def _flat(net: Network) -> list[np.ndarray]:
    return [*net.inputs, *net.states, net.attention, net.output, net.shift]


def new_network(seed: int = 11) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return Network([draw(INPUTS, 3 * STATES) for _ in range(2)], [draw(STATES, 3 * STATES) for _ in range(2)],
                   draw(2 * STATES), draw(2 * STATES), np.zeros(1, np.float32))


def fit_network(inputs: np.ndarray, places: np.ndarray, toxic: np.ndarray, steps: int = 400, batch: int = 256,
                rate: float = 0.01) -> Network:
    net, rng = new_network(), np.random.default_rng(5)
    first, second = ([np.zeros_like(w) for w in _flat(net)] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(toxic), min(batch, len(toxic)))
        for w, g, a, b in zip(_flat(net), _flat(slopes(net, inputs, places[pick], toxic[pick])[1]), first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return net


def seen_in(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """In how many clean and how many toxic texts something of each bucket occurs."""
    seen = np.unique(text * BUCKETS + bucket)
    is_toxic = toxic[seen // BUCKETS]
    return np.stack([np.bincount(seen[is_toxic == c] % BUCKETS, minlength=BUCKETS) for c in (False, True)])


def evidence(seen: np.ndarray, toxic: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """Log odds that a toxic text rather than a clean one holds something of each bucket."""
    share = [(seen[int(c)] + prior) / (np.count_nonzero(toxic == c) + 2 * prior) for c in (False, True)]
    expected = np.log((prior / (np.count_nonzero(toxic) + 2 * prior)) / (prior / (np.count_nonzero(~toxic) + 2 * prior)))
    return (np.log(share[1] / share[0]) - expected).astype(np.float32)


def weigh(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of words and of runs of bytes, counted over a few texts at a time."""
    words, parts = (np.zeros((2, BUCKETS), np.int64) for _ in range(2))
    for first, last, found in W.slices(pa.array(texts, pa.string()), W.ALNUM):
        spelled, own = spell(found), toxic[first:last]
        text = np.repeat(np.arange(last - first), np.diff(found.row))
        runs = np.diff(spelled.bounds)[spelled.which]
        at = np.arange(runs.sum()) + np.repeat(spelled.bounds[spelled.which] - (np.cumsum(runs) - runs), runs)
        words += seen_in(text, spelled.word[spelled.which], own)
        parts += seen_in(np.repeat(text, runs), spelled.runs[at], own)
    return evidence(words, toxic), evidence(parts, toxic)


def strongest_windows(texts: list[str], of_word: np.ndarray, of_run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(inputs, places, text)`` of the window with the strongest signs in each text with words."""
    inputs, places, rows, size = [], [], [], 0
    for first, _, found in W.slices(pa.array(texts, pa.string()), W.ALNUM):
        spelled = spell(found)
        own = word_inputs(of_word, of_run, spelled)
        text, at = windows(found.row, spelled.which, len(own) - 1)
        signs = np.maximum(own[:, 1], own[:, 2])[at].max(axis=1)
        order = np.lexsort((-signs, text))
        best = order[np.unique(text[order], return_index=True)[1]]
        used, which = np.unique(at[best], return_inverse=True)
        # Places beyond a text share one last row, whichever slice they are in.
        places.append(np.where(at[best] == len(own) - 1, -1, which.reshape(-1, WINDOW) + size))
        inputs.append(own[used])
        rows.append(text[best] + first)
        size += len(used)
    every = np.concatenate(places)
    return (np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)]), np.where(every < 0, size, every), np.concatenate(rows))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Fits the network on half of the texts with words weighed on the other; then weighs on all."""
    inputs, places, text = strongest_windows(texts[1::2], *weigh(texts[::2], toxic[::2]))
    net = fit_network(inputs, places, toxic[1::2][text].astype(np.float32))
    return Model(*weigh(texts, toxic), net)


def text_scores(column: pa.Array, model: Model) -> np.ndarray:
    """The highest window score of each text."""
    out = np.zeros(len(column))
    for first, last, found in W.slices(column, W.ALNUM):
        spelled = spell(found)
        inputs = model.inputs(spelled)
        text, places = windows(found.row, spelled.which, len(inputs) - 1)
        if len(text):
            np.maximum.at(out, text + first, _sigmoid(window_logits(model.network, inputs, places)).astype(np.float64))
    return out


def train(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", key: str = "doc_id", label: str = "toxic",
          toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS) -> Model | None:
    """Fits on labelled rows where ``usable`` (a condition on ``key``) holds; None without both kinds."""
    short = docs.where(F.length(text) <= SAMPLE_CHARS).select(key)
    known = labels.where(usable).join(short, key, "left_semi")
    keys = {k: c == 1 for c, most in ((0, clean_rows), (1, toxic_rows))
            for k in sample_keys(known.where(F.col(label) == c), key, most)}
    rows = (docs.where(F.col(key).isin([*keys]) & (F.length(text) <= SAMPLE_CHARS)).select(key, text).collect()
            if keys else [])
    rows = sorted({r[0]: r[1] for r in rows}.items(), key=lambda r: (keys[r[0]], r[0]))
    toxic = np.array([keys[r[0]] for r in rows], bool)
    if min(np.count_nonzero(toxic), np.count_nonzero(~toxic)) < 2:
        return None
    return fit([r[1] for r in rows], toxic)


def score(docs: DataFrame, model: Model | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds ``score``, the chance that a text is toxic, to each row, replacing a column of that name."""
    docs = docs.drop(*({"score"} - {text}))
    kept = [c for c in docs.columns if keep_text or c != text]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows) if sent.value is None else text_scores(batch.column(text), sent.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found)], [*kept, "score"])

    return docs.mapInArrow(run, docs.select(*kept, F.lit(0.0).alias("score")).schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, without a look at the labels of held-out rows."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, table(spark, folder, "labels"), fold("doc_id", FOLDS) != HELD_OUT)
    return score(docs, model, keep_text=False).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))
