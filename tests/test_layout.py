"""Layout jobs keep rows whole and make filters touch fewer files."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter

from pyspark.sql import functions as F

from lakeledger.operators import layout
from lakeledger.plans.gold import gold_transactions
from lakeledger.plans.layout import date_range_scan, write_fact
from lakeledger.plans.silver import silver_transactions
from tests.conftest import folder


def _files_touched(spark, path, col, value):
    stats = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(
        F.min(col).alias("lo"), F.max(col).alias("hi")
    )
    return stats.filter((F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value))).count()


def test_zorder_keeps_rows_and_skips_files_on_every_column(spark, scratch_dir):
    gold = gold_transactions(spark, folder("sf0.01"))
    cols = ["branch_name", "transaction_date", "customer_id"]
    zpath, spath = os.path.join(scratch_dir, "z"), os.path.join(scratch_dir, "s")
    layout.write_clustered(gold, zpath, cols, 16)
    gold.repartitionByRange(16, cols[0]).sortWithinPartitions(cols[0]).write.parquet(spath)
    z = spark.read.parquet(zpath)
    assert Counter(map(tuple, z.collect())) == Counter(map(tuple, gold.collect()))
    sample = gold.filter(F.col("customer_id").isNotNull() & F.col("branch_name").isNotNull()).first()
    z_total = s_total = 0
    for c in cols:
        z_total += _files_touched(spark, zpath, c, sample[c])
        s_total += _files_touched(spark, spath, c, sample[c])
    # Sorting on the first column leaves the other columns spread over
    # nearly every file; the Z-order keeps all three selective.
    assert z_total < s_total
    for c in cols[1:]:
        assert _files_touched(spark, zpath, c, sample[c]) < 16


def test_manifest_lookup_reads_only_candidate_files(spark, scratch_dir):
    gold = gold_transactions(spark, folder("sf0.001"))
    path = os.path.join(scratch_dir, "z")
    layout.write_clustered(gold, path, ["customer_id"], 8)
    cid = gold.filter(F.col("customer_id").isNotNull()).first()["customer_id"]
    files = layout.candidate_files(spark, path, "customer_id", cid)
    assert 0 < len(files) < 8
    got = layout.read_matching(spark, path, "customer_id", cid)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, gold.filter(F.col("customer_id") == cid).collect()))
    assert layout.read_matching(spark, path, "customer_id", -1).count() == 0


def test_compaction_keeps_rows_and_reduces_files(spark, scratch_dir):
    fact = silver_transactions(spark, folder("sf0.001"))
    small = os.path.join(scratch_dir, "small")
    fact.repartition(12).write.partitionBy("transaction_date").parquet(small)
    out = layout.compact_table(spark, small, os.path.join(scratch_dir, "compacted"), ("transaction_date",))
    before = {r[0]: r[1] for r in layout.files_per_partition(spark, small, "transaction_date").collect()}
    after = {r[0]: r[1] for r in layout.files_per_partition(spark, out, "transaction_date").collect()}
    assert set(before) == set(after)
    for day, n in before.items():
        if n > 1:
            assert after[day] < n
    cols = fact.columns
    assert Counter(map(tuple, spark.read.parquet(out).select(*cols).collect())) == Counter(map(tuple, fact.collect()))
    # A second compaction is a new version; the first stays readable.
    again = layout.compact_table(spark, small, os.path.join(scratch_dir, "compacted"), ("transaction_date",))
    assert again != out and spark.read.parquet(out).count() == fact.count()


def test_date_range_scan_prunes_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    write_fact(spark, folder("sf0.001"), path)
    df = date_range_scan(spark, path, "2024-03-01", "2024-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_date" in plan
    days = {r[0] for r in df.select("transaction_date").distinct().collect()}
    assert days and all(d.month == 3 for d in days)
    assert date_range_scan(spark, path, "2025-01-01", "2025-01-31").count() == 0


def test_restatement_drift_counts_changed_transactions(spark):
    from lakeledger.plans.gold import gold_restatement_drift, gold_transactions_stream

    path = folder("sf0.001")
    by_id_a, by_id_r = {}, {}
    for row in gold_transactions_stream(spark, path).collect():
        by_id_a.setdefault(row["transaction_id"], Counter())[tuple(row)] += 1
    for row in gold_transactions(spark, path).collect():
        by_id_r.setdefault(row["transaction_id"], Counter())[tuple(row)] += 1
    want = sum(1 for k in set(by_id_a) | set(by_id_r) if by_id_a.get(k) != by_id_r.get(k))
    got = gold_restatement_drift(spark, path).agg(F.sum("drifted")).first()[0]
    assert got == want and want > 0


def test_clustering_tells_apart_names_that_begin_alike(spark, scratch_dir):
    names = spark.range(4000).selectExpr("concat('Branch of the north ', lpad(id % 400, 3, '0')) name", "id")
    layout.write_clustered(names, f"{scratch_dir}/names", ["name"], 8)
    assert len(layout.candidate_files(spark, f"{scratch_dir}/names", "name", "Branch of the north 123")) <= 2
    assert spark.read.parquet(f"{scratch_dir}/names").count() == 4000


def test_a_value_that_half_the_rows_share_fills_files_of_like_size(spark, scratch_dir):
    rows = spark.range(8000).selectExpr("if(id % 2 = 0, 7, id) k", "if(id % 2 = 0, 'x', concat('n', id % 50)) name", "id")
    layout.write_clustered(rows, f"{scratch_dir}/busy", ["k", "name"], 8)
    found = spark.read.parquet(f"{scratch_dir}/busy")
    sizes = [r[1] for r in found.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert sum(sizes) == 8000 and found.distinct().count() == 8000
    assert max(sizes) <= 2000 and len(layout.candidate_files(spark, f"{scratch_dir}/busy", "k", 7)) >= 3


def test_zorder_codes_compute_each_bucket_once(spark):
    bounds = list(range(0, 2550, 10))
    rows = spark.range(-5, 2600).selectExpr("if(id = -5, null, id) v", "id % 7 w")
    buckets = [layout.rank_bucket(F.col("v"), bounds), layout.rank_bucket(F.col("w"), [3, 5])]
    coded = rows.select("v", "w", layout.interleave(buckets, 8).alias("z"))
    assert coded._jdf.queryExecution().analyzed().toString().count("aggregate(") == 2
    for v, w, z in coded.collect():
        a, b = 0 if v is None else bisect_right(bounds, v), bisect_right([3, 5], w)
        assert z == sum((a >> i & 1) << 2 * i | (b >> i & 1) << 2 * i + 1 for i in range(8))
