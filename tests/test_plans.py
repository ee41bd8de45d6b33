"""The physical plans keep the shapes the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import enrich
from lakeledger.plans import gold, reports, silver
from tests.conftest import folder


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_broadcasts_small_lookups_and_prunes_columns(spark):
    plan = _plan(gold.gold_transactions(spark, folder("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 2
    # Branches and products are read from the copies whose size was checked.
    assert "/lookup-" in plan and "branch_name" in plan and "product_category" in plan
    # The wide table never reads the memo text of the transaction feed.
    assert "memo" not in plan


def test_fact_is_never_shuffled_by_delivery(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(silver.silver_transactions(spark, folder("sf0.001")))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_limits_each_task_before_the_shuffle(spark):
    plan = _plan(reports.top_accounts_by_month(spark, folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_cached_dimension_serves_two_users_and_is_let_go(spark):
    source = spark.range(100).withColumnRenamed("id", "account_id").groupBy("account_id").count()
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(RuntimeError):
        with enrich.cached_dimension(source) as dimension:
            users = [dimension.where("account_id > 5"), spark.range(9).join(dimension, F.col("id") == F.col("account_id"))]
            assert [df.count() for df in users] == [94, 9] and all("InMemoryTableScan" in plan(df) for df in users)
            raise RuntimeError("a job failed")
    assert not dimension.is_cached and "InMemoryTableScan" not in plan(source.where("account_id > 5"))
