"""The one-pass restatements equal a plain sequential model of the loads.

The model applies deliveries one at a time in date order, exactly as the
incremental jobs do; Hypothesis generates many small histories with odd
flags, NULL keys, repeated rows and differing copies. All generated
histories of one test run are evaluated in a single Spark job by giving
each its own key range.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeledger.operators.dedup import admitted_facts
from lakeledger.operators.upsert import current_row_restate, current_row_upsert, scd1_restate, scd1_upsert
from lakeledger.spec import Col, FeedSpec

FLAGS = ["TRUE", "FALSE", "true", " y ", "maybe", None, "1", "0"]
NAMES = ["a", "b", None]
DAY0 = dt.date(2024, 1, 1)


def reads_true(flag):
    return flag is not None and flag.strip().lower() in ("true", "t", "yes", "y", "1")


def order_key(row):
    """Spark's struct ordering: NULL sorts first."""
    return tuple((v is not None, v) for v in row)


def model_current_upsert(deliveries):
    state = []
    for _, rows in sorted(deliveries, key=lambda x: x[0]):
        src = sorted(set(r for r in rows if r[0] is not None), key=order_key)
        by_key = {}
        for r in src:
            by_key.setdefault(r[0], []).append(r)
        current_keys = {r[0] for r in state if reads_true(r[2])}
        winner = {k: max(rs, key=lambda r: (reads_true(r[2]), order_key(r[1:]))) for k, rs in by_key.items()}
        nxt = [winner[r[0]] if reads_true(r[2]) and r[0] in winner else r for r in state]
        for k, rs in by_key.items():
            if k not in current_keys:
                nxt.extend(rs)
        state = nxt
    return state


def model_scd1(deliveries):
    state = {}
    for _, rows in sorted(deliveries, key=lambda x: x[0]):
        by_key = {}
        for r in rows:
            if r[0] is not None:
                by_key.setdefault(r[0], []).append(r)
        for k, rs in by_key.items():
            state[k] = max(rs, key=lambda r: order_key(r[1:]))
    return list(state.values())


def model_fact(deliveries, delay=2):
    admitted, latest = {}, None
    for _, rows in sorted(deliveries, key=lambda x: x[0]):
        wm = latest - dt.timedelta(days=delay) if latest else None
        valid = [r for r in rows if r[0] is not None and r[1] is not None]
        for r in sorted((r for r in valid if wm is None or r[1] > wm), key=lambda r: order_key(r[1:]), reverse=True):
            admitted.setdefault(r[0], r)
        if valid:
            top = max(r[1] for r in valid)
            latest = top if latest is None or top > latest else latest
    return list(admitted.values())


row_dim = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(NAMES), st.sampled_from(FLAGS))
history_dim = st.lists(
    st.tuples(st.integers(0, 6), st.lists(row_dim, min_size=1, max_size=5)), min_size=1, max_size=5, unique_by=lambda x: x[0]
)
row_fact = st.tuples(
    st.sampled_from([1, 2, 3, 4, None]),
    st.one_of(st.none(), st.integers(0, 12).map(lambda d: DAY0 + dt.timedelta(days=d))),
    st.sampled_from(["x", "y", None]),
)
history_fact = st.lists(
    st.tuples(st.integers(0, 10), st.lists(row_fact, min_size=1, max_size=6)), min_size=1, max_size=6, unique_by=lambda x: x[0]
)


def _offset(histories, width=10):
    """Flattened rows with each history's keys moved into its own range."""
    out = []
    for i, h in enumerate(histories):
        for day, rows in h:
            for r in rows:
                key = None if r[0] is None else r[0] + i * width
                out.append((key, *r[1:], DAY0 + dt.timedelta(days=day)))
    return out


def _shift(rows, i, width=10):
    return [(r[0] + i * width, *r[1:]) for r in rows]


@settings(max_examples=1, deadline=None)
@given(st.lists(history_dim, min_size=30, max_size=30))
def test_current_row_restate_matches_model(spark, histories):
    df = spark.createDataFrame(_offset(histories), "k int, name string, flag string, delivery_date date")
    got = Counter(tuple(r) for r in current_row_restate(df, "k", ["k", "name", "flag"], "flag").collect())
    want = Counter()
    for i, h in enumerate(histories):
        want.update(_shift(model_current_upsert([(DAY0 + dt.timedelta(days=d), rows) for d, rows in h]), i))
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(history_dim, min_size=30, max_size=30))
def test_scd1_restate_matches_model(spark, histories):
    df = spark.createDataFrame(_offset(histories), "k int, name string, flag string, delivery_date date")
    got = Counter(tuple(r) for r in scd1_restate(df, "k", ["k", "name", "flag"]).collect())
    want = Counter()
    for i, h in enumerate(histories):
        want.update(_shift(model_scd1([(DAY0 + dt.timedelta(days=d), rows) for d, rows in h]), i))
    assert got == want


SPEC = FeedSpec(
    feed="t", source_table="t", raw_table="t", silver_table="t",
    columns=(Col("k", "id", spark_type="int"), Col("d", "date", spark_type="date"), Col("v")),
    key="k", load="dedup_append", required=("k", "d"), event_time="d", watermark_days=2,
)


@settings(max_examples=8, deadline=None)
@given(history_fact)
def test_fact_restate_matches_model(spark, history):
    # The watermark is global to a history, so each history is its own job.
    rows = [(*r, DAY0 + dt.timedelta(days=day)) for day, rs in history for r in rs]
    df = spark.createDataFrame(rows, "k int, d date, v string, delivery_date date")
    got = Counter(tuple(r) for r in admitted_facts(df, SPEC).select("k", "d", "v").collect())
    want = Counter(model_fact([(DAY0 + dt.timedelta(days=d), rs) for d, rs in history]))
    assert got == want


def test_incremental_upserts_match_restatement(spark):
    """Applying deliveries one by one with the incremental upserts gives the
    same dimension as the one-pass restatement."""
    rows = [
        (1, "a", "TRUE", 0), (1, "b", "TRUE", 0), (2, "a", "FALSE", 0), (3, "a", "maybe", 0),
        (1, "c", "FALSE", 1), (2, "b", "TRUE", 1), (3, "b", "TRUE", 1), (None, "z", "TRUE", 1),
        (1, "d", "TRUE", 2), (2, "c", " y ", 2), (2, "c", " y ", 2), (2, "d", "TRUE", 2), (4, None, None, 2),
        (2, "e", "0", 3), (4, "a", "1", 3),
    ]
    data = [(k, n, f, DAY0 + dt.timedelta(days=d)) for k, n, f, d in rows]
    df = spark.createDataFrame(data, "k int, name string, flag string, delivery_date date")
    cur = spark.createDataFrame([], "k int, name string, flag string")
    acc = spark.createDataFrame([], "k int, name string, flag string")
    for d in range(4):
        batch = df.filter(F.col("delivery_date") == F.lit(DAY0 + dt.timedelta(days=d))).drop("delivery_date")
        cur = spark.createDataFrame(current_row_upsert(cur, batch, "k", "flag").collect(), cur.schema)
        acc = spark.createDataFrame(scd1_upsert(acc, batch, "k").collect(), acc.schema)
    restated = current_row_restate(df, "k", ["k", "name", "flag"], "flag")
    assert Counter(map(tuple, cur.collect())) == Counter(map(tuple, restated.collect()))
    assert Counter(map(tuple, acc.collect())) == Counter(map(tuple, scd1_restate(df, "k", ["k", "name", "flag"]).collect()))
    model = model_current_upsert([(DAY0 + dt.timedelta(days=d), [(k, n, f) for k, n, f, dd in rows if dd == d]) for d in range(4)])
    assert Counter(map(tuple, cur.collect())) == Counter(model)
