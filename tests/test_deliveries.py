"""Loads of several deliveries at once, strict loads, and what each leaves on disk. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeledger.spec import ACCOUNTS, BANKING, CUSTOMERS, TRANSACTIONS
from lakeledger.streaming import deliveries, refresh, silver, storage, totals
from lakeledger.streaming.storage import Warehouse
from lakeledger.streaming.tables import PART, PartTable


def land(spark, wh, spec, day, rows, name="file.csv"):
    path = f"{wh.landing_dir(spec)}/2024/01/{day:02d}/{name}"
    storage.ensure_dir(spark, path.rsplit("/", 1)[0])
    storage.write_text(spark, path, "\n".join([",".join(spec.names), *rows]) + "\n")
    return path


def made_up(rng, day):
    """One delivery of each feed, with repeats, late rows, unreadable values and copies that differ."""
    date = lambda back: f"2024-01-{max(day - rng.randint(0, back), 1):02d}"
    some = lambda n, row: [row() for _ in range(rng.randint(1, n))]
    return {
        TRANSACTIONS: some(30, lambda: f"{rng.choice(['', rng.randint(1, 60), 'x'])},{rng.randint(1, 6)},{rng.randint(1, 3)},"
                                       f"{rng.randint(1, 3)},{date(6)},{rng.randint(1, 9)}.50,DEBIT,ATM"),
        ACCOUNTS: some(5, lambda: f"{rng.randint(1, 6)},{rng.randint(1, 4)},{rng.choice(['LOAN', 'SAVINGS'])},EUR,2024-01-01,OPEN"),
        CUSTOMERS: some(5, lambda: f"{rng.randint(1, 4)},{rng.choice('AB')},C,,,DE,LOW,01-01-2024,,{rng.choice(['TRUE', 'true', 'FALSE'])}"),
        BANKING[3]: some(2, lambda: f"{rng.randint(1, 3)},{rng.choice(['North', 'South'])},EMEA"),
        BANKING[4]: some(2, lambda: f"{rng.randint(1, 3)},Card,Payments"),
    }


def run(spark, wh):
    refresh.refresh(spark, wh)
    refresh.await_all([totals.daily_totals_query(spark, wh)])


def test_a_small_delivery_rewrites_only_its_bucket_and_day(spark, scratch_dir):
    wh = Warehouse.under(scratch_dir)
    land(spark, wh, ACCOUNTS, 3, [f"{i},1,LOAN,EUR,2024-01-01,OPEN" for i in range(200)])
    land(spark, wh, TRANSACTIONS, 3, [f"{i},1,1,1,2024-01-0{1 + i % 3},5.00,DEBIT,ATM" for i in range(60)])
    specs = (TRANSACTIONS, ACCOUNTS)
    refresh.ingest(spark, wh, specs)
    refresh.load_silver(spark, wh, specs)
    parts = [silver.silver_table(wh, s).state(spark)["parts"] for s in specs]
    assert [len(p) for p in parts] == [3, ACCOUNTS.buckets]
    land(spark, wh, ACCOUNTS, 4, ["7,1,LOAN,EUR,2024-01-01,CLOSED"])
    land(spark, wh, TRANSACTIONS, 4, ["100,1,1,1,2024-01-03,5.00,DEBIT,ATM", "5,1,1,1,2024-01-02,5.00,DEBIT,ATM"])
    refresh.ingest(spark, wh, specs)
    refresh.load_silver(spark, wh, specs)
    after = [silver.silver_table(wh, s).state(spark)["parts"] for s in specs]
    assert [sum(new[k] != old[k] for k in old) for old, new in zip(parts, after)] == [1, 1]
    assert {r["files"] for r in silver.silver_table(wh, TRANSACTIONS).files(spark).collect()} == {1}


@pytest.mark.parametrize("spec, good, bad", [
    (TRANSACTIONS, "1,1,1,1,2024-01-03,5.00,DEBIT,ATM", "2,1,1,1,2024-01-03,five,DEBIT,ATM"),
    (ACCOUNTS, "1,1,LOAN,EUR,2024-01-01,OPEN", "2,1,LOAN,EUR,someday,OPEN"),
    (BANKING[3], "1,North,EMEA", "one,North,EMEA"),
])
def test_a_strict_load_refuses_a_delivery_whole(spark, scratch_dir, spec, good, bad):
    wh = Warehouse.under(scratch_dir)
    land(spark, wh, spec, 3, [good])
    refresh.ingest(spark, wh, (spec,))
    refresh.load_silver(spark, wh, (spec,), on_error="fail")
    land(spark, wh, spec, 4, [good.replace("1,", "3,", 1), bad])
    refresh.ingest(spark, wh, (spec,))
    with pytest.raises(Exception, match="cannot hold"):
        refresh.load_silver(spark, wh, (spec,), on_error="fail")
    assert silver.read_silver(spark, wh, spec).count() == 1
    refresh.load_silver(spark, wh, (spec,))  # a lenient load takes it
    assert silver.read_silver(spark, wh, spec).count() > 1


def test_known_ids_are_never_broadcast(spark, scratch_dir):
    wh, log = Warehouse.under(scratch_dir), spark._jsparkSession.sharedState().statusStore()
    for day in (3, 4):
        land(spark, wh, TRANSACTIONS, day, [f"{i},1,1,1,2024-01-03,5.00,DEBIT,ATM" for i in range(day, 20 + day)])
        refresh.ingest(spark, wh, (TRANSACTIONS,))
        before = log.executionsCount()
        refresh.load_silver(spark, wh, (TRANSACTIONS,))
    runs = log.executionsList(before, 1000)
    joins = [line for i in range(runs.size()) for line in runs.apply(i).physicalPlanDescription().splitlines()
             if "Join LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert silver.read_silver(spark, wh, TRANSACTIONS).count() == 21


def test_bounded_loads_forget_old_ids(spark, scratch_dir):
    single, backlog = Warehouse.under(f"{scratch_dir}/single"), Warehouse.under(f"{scratch_dir}/backlog")
    # Id 1 comes again: while it is known, after it was forgotten, and once more while it is known.
    sent = {3: [(1, 3), (2, 3)], 5: [(1, 5), (3, 5)], 7: [(3, 7), (4, 8), (4, 8)], 9: [(5, 9), (5, 2)], 10: [(1, 10), (2, 5)], 11: [(1, 11)]}
    for day, rows in sent.items():
        for wh in (single, backlog):
            land(spark, wh, TRANSACTIONS, day, [f"{i},1,1,1,2024-01-{at:02d},5.00,DEBIT,ATM" for i, at in rows])
            if wh is single or day in (7, 11):
                refresh.ingest(spark, wh, (TRANSACTIONS,))
                refresh.await_all([silver.bounded_fact_query(spark, wh, TRANSACTIONS, "bounded")])
    want = [(1, 3), (1, 10), (2, 3), (3, 5), (4, 8), (5, 9)]
    for wh in (single, backlog):
        found = silver.read_bounded(spark, wh, TRANSACTIONS, "bounded").collect()
        assert sorted((r["transaction_id"], r["transaction_date"].day) for r in found) == want
        # Only ids of the late window are remembered.
        assert {r[0] for r in silver.remembered_ids(wh, TRANSACTIONS, "bounded").read(spark).collect()} == {1, 4, 5}
    # A load that died before it noted its ids is repeated without adding its rows twice.
    last = f"{silver.remembered_ids(backlog, TRANSACTIONS, 'bounded').path}/log/0000000005.json"
    storage.remove_made(spark, last)
    silver.load_bounded_fact(spark, backlog, TRANSACTIONS, "bounded")
    assert storage.exists(spark, last) and silver.read_bounded(spark, backlog, TRANSACTIONS, "bounded").count() == len(want)


def test_customers_keep_their_load_time(spark, scratch_dir):
    wh = Warehouse.under(scratch_dir)
    land(spark, wh, CUSTOMERS, 3, ["1,A,B,,,DE,LOW,01-01-2024,,TRUE"])
    refresh.ingest(spark, wh, (CUSTOMERS,))
    refresh.load_silver(spark, wh, (CUSTOMERS,))
    stamps = silver.history_table(wh, CUSTOMERS).read(spark).select(F.col("event_date") > F.lit("2024-01-01")).collect()
    assert [r[0] for r in stamps] == [True]


def test_part_table_shows_whole_commits(spark, scratch_dir):
    table = PartTable(f"{scratch_dir}/t", "a int")
    rows = lambda *pairs: spark.createDataFrame(pairs, f"a int, {PART} string")
    first = table.write(rows((1, "x"), (2, "y")))
    assert table.read(spark).count() == 0
    table.commit(spark, 0, first)
    table.commit(spark, 1, table.write(rows((3, "x"))))
    assert sorted(r.a for r in table.read(spark).collect()) == [2, 3]
    assert [r.a for r in table.read(spark, after=0).collect()] == [3]
    table.commit(spark, 1, table.write(rows((9, "x"))))  # the first commit of a number stays
    assert sorted(r.a for r in table.read(spark).collect()) == [2, 3] and len(table.unused(spark)) == 1
    table.commit(spark, 2, table.write(rows((4, "x"))), replace=False)
    assert sorted(r.a for r in table.read(spark).collect()) == [2, 3, 4]
