"""Result comparison helpers: Spark DataFrames against DuckDB SQL over the
same landed Parquet tables, as multisets (or in order when asked)."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

FEEDS = (
    "txn_feed",
    "account_feed",
    "customer_feed",
    "branch_feed",
    "product_feed",
    "access_grants",
    "access_levels",
)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False, key=None):
    a, b = normalise(spark_rows), normalise(oracle_rows)
    if ordered:
        pick = key or (lambda r: r)
        assert [pick(r) for r in a] == [pick(r) for r in b]
        return
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:10]
        only_b = list((cb - ca).elements())[:10]
        raise AssertionError(
            f"rows differ: spark={len(a)} oracle={len(b)}\nonly in spark: {only_a}\nonly in oracle: {only_b}"
        )
