"""Raw ingest of CSV files that quote, break lines or are read again after a failure."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeledger.spec import ACCOUNTS, BRANCHES, CUSTOMERS
from lakeledger.streaming import bronze, refresh, silver, storage
from lakeledger.streaming.storage import Warehouse


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse.under(scratch_dir)


def land(spark, wh, spec, day, text):
    path = f"{wh.landing_dir(spec)}/2024/01/{day:02d}/file.csv"
    storage.ensure_dir(spark, path.rsplit("/", 1)[0])
    storage.write_text(spark, path, text)
    return path


def test_quotes_and_line_breaks_are_kept(spark, wh):
    land(spark, wh, BRANCHES, 1, 'branch_id,"branch_name",region,"no,te"\n1,"say ""hi"" now",EMEA,\n2,"two\nlines","q"",x",extra\n')
    refresh.ingest(spark, wh, (BRANCHES,))
    rows = bronze.read_raw(spark, wh, BRANCHES).orderBy("branch_id").collect()
    assert [(r.branch_id, r.branch_name, r.region) for r in rows] == [("1", 'say "hi" now', "EMEA"), ("2", "two\nlines", 'q",x')]
    assert rows[1]["no,te"] == "extra"


def test_a_replayed_batch_adds_nothing(spark, wh, monkeypatch):
    path = land(spark, wh, BRANCHES, 1, "branch_id,branch_name,region\n1,a,EMEA\n2,b,EMEA\n")
    # The first attempt dies after its files are written and before they are moved into the table.
    with monkeypatch.context() as broken:
        broken.setattr(storage, "rename", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            bronze.ingest_files(spark, wh, BRANCHES, [path], 0)
    for _ in range(2):
        bronze.ingest_files(spark, wh, BRANCHES, [path], 0)
    assert bronze.read_raw(spark, wh, BRANCHES).count() == 2


def test_deliveries_landed_together_are_applied_in_order(spark, wh):
    accounts = "account_id,customer_id,account_type,currency,open_date,status\n7,70,LOAN,EUR,2024-01-01,"
    land(spark, wh, ACCOUNTS, 1, accounts + "OPEN\n")
    land(spark, wh, ACCOUNTS, 2, accounts + "CLOSED\n")
    names = ",".join(CUSTOMERS.text_columns)
    land(spark, wh, CUSTOMERS, 1, f"{names}\n70,Ann,B,,,DE,LOW,01-01-2024,,TRUE\n")
    land(spark, wh, CUSTOMERS, 2, f"{names}\n70,Ann,A,,,DE,LOW,01-01-2024,,TRUE\n")
    refresh.ingest(spark, wh, (ACCOUNTS, CUSTOMERS))
    refresh.load_silver(spark, wh, (ACCOUNTS, CUSTOMERS))
    assert [r.status for r in silver.read_silver(spark, wh, ACCOUNTS).collect()] == ["CLOSED"]
    assert [r.last_name for r in silver.read_silver(spark, wh, CUSTOMERS).collect()] == ["A"]


def test_headers_are_found_without_reading_the_rows(spark, tmp_path):
    # Files made up for this test.
    (tmp_path / "a b.csv").write_bytes("﻿id,\"first, last\" \r\n1,x\r\n".encode())
    (tmp_path / "empty.csv").write_bytes(b"")
    spark.sparkContext.setJobGroup("headers", "headers")
    found = bronze.file_headers(spark, [f"file:{tmp_path}/a b.csv", f"file:{tmp_path}/empty.csv"])
    assert found == {f"file:{tmp_path}/a b.csv": ["id", "first, last"]}
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")


def test_days_in_paths_are_found_without_patterns(spark):
    # Paths made up for this test.
    folders = ["2024/01/02", "2024/02/30", "2024/1/02", "2024/01/2 ", "2024/01/2T", "2024-01-02", " 024/01/02", "+024/01/02",
               "2024/01/02/x", "x2024/01/02", "2024/13/01", "1999/12/31", "x", "2024/01"]
    paths = [f"file:/data/landing/{f}/a.csv" for f in folders] + ["a.csv", "", "2024/01/02/a.csv", "/2024/01/02/", None]

    def plain(path):
        found = re.search(r"(?:^|/)(\d{4}/\d{2}/\d{2})/[^/]*$", path or "")
        try:
            return found and datetime.strptime(found[1], "%Y/%m/%d").date()
        except ValueError:
            return None

    days = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, path string").select("i", bronze.day_in_path(F.col("path")).alias("day"))
    assert [r.day for r in days.orderBy("i").collect()] == [plain(p) for p in paths]


def test_lines_are_read_without_patterns(spark, wh):
    path = land(spark, wh, BRANCHES, 1, "branch_id,branch_name,region\n1,a,EMEA\n")
    names = ["branch_id", "branch_name", "region"]
    read = bronze.read_with_header(spark, [path], names, names)
    assert "regexp" not in read._jdf.queryExecution().optimizedPlan().toString()
    assert [r[:4] for r in read.collect()] == [("1", "a", "EMEA", None)]
