"""Audits over a few landed rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeledger.plans import audits
from lakeledger.plans.quality import row_digest
from lakeledger.spec import ACCOUNTS, BRANCHES, CUSTOMERS, PRODUCTS, TRANSACTIONS, conform

DAY = lambda n: dt.date(2024, 1, n)


def landed(spark, folder, spec, rows):
    """Writes rows of (landing day, values of the first columns) as a landed feed."""
    names = [*spec.text_columns]
    full = [(*values, *[None] * (len(names) - len(values)), f"landing/{spec.feed}/2024/01/{day:02d}/a.csv",
             dt.datetime(2024, 1, day, 5)) for day, *values in rows]
    schema = ", ".join(f"{c} string" for c in names) + ", source_file string, landed_at timestamp"
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{spec.source_table}.parquet")


@pytest.fixture()
def folder(spark, scratch_dir):
    landed(spark, scratch_dir, TRANSACTIONS, [
        (2, "1", "7", None, None, "2024-01-01", "10.00"), (2, "2", "7", None, None, "2024-01-01", None),
        (2, "x", "7", None, None, "2024-01-01", "1.00"), (9, "3", "8", None, None, "2024-01-08", "5.00"),
        (9, "1", "7", None, None, "2024-01-01", "12.50"), (12, "4", "9", None, None, "2024-01-06", "3.00"),
        (12, "5", None, None, None, "2024-01-11", "1,0")])
    landed(spark, scratch_dir, ACCOUNTS, [(2, "7", "70"), (2, "8", "80"), (2, "9", "nobody")])
    landed(spark, scratch_dir, CUSTOMERS, [
        (3, "70", *[None] * 5, "LOW"), (5, "70", *[None] * 5, "LOW"), (6, "70", *[None] * 5, None),
        (7, "70", *[None] * 5, "LOW"), (4, "80", *[None] * 5, "HIGH")])
    landed(spark, scratch_dir, BRANCHES, [(2, "1", "a", "EMEA")])
    landed(spark, scratch_dir, PRODUCTS, [(2, "", "a", "b")])
    return scratch_dir


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_landing_lag(spark, folder):
    found = audits.landing_lag_profile(spark, folder)
    assert rows(found, "delivery_date", "lag_days", "row_count", "share", "late", "late_share") == [
        (DAY(12), 1, 1, 0.5, False, 0.5), (DAY(12), 6, 1, 0.5, True, 0.5), (DAY(2), 1, 2, 1.0, False, 0.0),
        (DAY(9), 1, 1, 0.5, False, 0.0), (DAY(9), 8, 1, 0.5, False, 0.0)]


def test_adjustments(spark, folder):
    found = audits.month_end_adjustments(spark, folder)
    assert rows(found, "transaction_id", "transaction_date", "reason", "booked_amount", "adjustment") == [
        (1, DAY(1), "corrected", Decimal("10.00"), Decimal("2.50")), (4, DAY(6), "late", None, Decimal("3.00"))]


def test_customer_versions(spark, folder):
    found = audits.customer_history(spark, folder)
    assert rows(found, "customer_id", "version", "risk_rating", "valid_from", "valid_to") == [
        (70, 1, "LOW", DAY(3), DAY(6)), (70, 2, None, DAY(6), DAY(7)), (70, 3, "LOW", DAY(7), None),
        (80, 1, "HIGH", DAY(4), None)]


def test_risk_as_known_on_the_day(spark, folder):
    found = audits.risk_at_booking(spark, folder)
    assert rows(found, "transaction_id", "customer_id", "risk_at_booking", "risk_latest") == [
        (1, 70, None, "LOW"), (2, 70, None, "LOW"), (3, 80, "HIGH", "HIGH"), (5, None, None, None)]


def test_strict_loads(spark, folder):
    found = audits.strict_load_check(spark, folder)
    assert rows(found, "feed", "delivery_date", "column_name", "failed_rows", "distinct_values") == [
        ("accounts", DAY(2), "customer_id", 1, 1), ("transactions", DAY(12), "amount", 1, 1),
        ("transactions", DAY(2), "transaction_id", 1, 1)]
    feed = spark.read.parquet(f"{folder}/txn_feed.parquet")
    with pytest.raises(Exception, match="transactions.amount cannot hold: 1,0"):
        conform(feed.filter("transaction_id = '5'"), TRANSACTIONS, on_error="fail").collect()
    assert conform(feed.filter("transaction_id = '4'"), TRANSACTIONS, on_error="fail").count() == 1


def test_row_digests_tell_rows_apart_as_their_columns_do(spark):
    # Rows made up for this test.
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("a", "b"), (None, None), ("-", "-")], "x string, y string")
    digests = [bytes(r[0]) for r in rows.select(row_digest(rows)).collect()]
    assert len(set(digests)) == 7 and {len(d) for d in digests} == {32}
