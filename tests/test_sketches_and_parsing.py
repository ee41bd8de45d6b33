"""Approximate reports stay within their stated error; parsing rules hold on
odd text (the values below are made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from lakeledger.functions import parse
from lakeledger.plans import sketches
from lakeledger.plans.gold import gold_transactions
from tests.conftest import folder


def test_distinct_estimate_within_five_percent(spark):
    path = folder("sf0.01")
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_customers_by_branch_month(spark, path).collect()}
    exact = (
        gold_transactions(spark, path).filter(F.col("customer_id").isNotNull())
        .groupBy("branch_name", F.trunc("transaction_date", "month").alias("m"))
        .agg(F.countDistinct("customer_id")).collect()
    )
    assert len(est) == len(exact)
    for b, m, n in exact:
        assert abs(est[(b, m)] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark):
    path = folder("sf0.01")
    got = {r["product_category"]: r for r in sketches.approx_amount_quantiles_by_category(spark, path).collect()}
    amounts = gold_transactions(spark, path).filter(F.col("amount").isNotNull()).select("product_category", "amount")
    groups: dict = {}
    for cat, amt in amounts.collect():
        groups.setdefault(cat, []).append(amt)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_parsing_rules(spark):
    rows = [(" 007", "2024-02-29", " -12.50 ", "31-01-2024", "2024-01-11 00:00:00", " Y "),
            ("N/A", "2024-02-30", "1,250.00", "31-02-2024", "2024-01-11", "maybe"),
            ("99999999999", "03-01-2024", "1e3", "1-2-2024", None, None),
            ("7.0", None, "1250", None, "x", "0")]
    df = spark.createDataFrame(rows, "i string, d string, m string, e string, t string, f string")
    got = df.select(
        parse.to_int_id("i"), parse.parse_date("d"), parse.parse_money("m"), parse.parse_date("e", "dd-MM-yyyy"),
        parse.parse_timestamp_utc("t"), parse.reads_true("f"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (7, dt.date(2024, 2, 29), decimal.Decimal("-12.50"), dt.date(2024, 1, 31), dt.datetime(2024, 1, 11), True),
        (None, None, None, None, None, False),
        (None, None, None, None, None, False),
        (None, None, decimal.Decimal("1250.00"), None, None, False),
    ]
