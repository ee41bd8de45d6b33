"""Access-policy queries over the wide table built from a landed folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import security
from lakeledger.plans.gold import gold_from_silver
from lakeledger.plans.silver import Silver
from lakeledger.sources.feeds import read_table
from lakeledger.streaming.storage import stored

GRANTS = "access_grants"
LEVELS = "access_levels"


# Session setting naming the end user a shared session queries for; without
# it the policies apply to the session's own ``current_user()``.
USER_SETTING = "lakeledger.user"


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold_from_silver(Silver(spark, folder))


def querying_user(spark: SparkSession, user: str | None = None) -> str | Column:
    """The user policies apply to: ``user``, else the session setting, else
    ``current_user()``."""
    if user is not None:
        return user
    return spark.conf.get(USER_SETTING, None) or F.current_user()


def branch_row_filter(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Wide-table rows of the branches ``user`` is granted."""
    return security.row_filter(_gold(spark, folder), read_table(spark, folder, GRANTS), querying_user(spark, user))


def pii_column_mask(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Every wide-table row, names masked unless ``user`` is admin."""
    return security.column_mask(_gold(spark, folder), read_table(spark, folder, LEVELS), querying_user(spark, user))


def secure_gold_view(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """The wide table as ``user`` may see it: a view over the written table that applies branch filter and name mask."""
    name = f"secure_gold_{uuid.uuid4().hex}"
    parts = {"wide": stored(_gold(spark, folder), "wide"), "grants": read_table(spark, folder, GRANTS), "levels": read_table(spark, folder, LEVELS)}
    for part, df in parts.items():
        df.createTempView(f"{name}_{part}")
    who = querying_user(spark, user)
    security.create_secure_view(spark, name, *(f"{name}_{part}" for part in parts), user=who if isinstance(who, str) else None, temporary=True)
    return spark.table(name)


def user_branch_daily_totals(spark: SparkSession, folder: str, user: str | None = None) -> DataFrame:
    """Daily rows and money per branch as ``user`` sees them."""
    return secure_gold_view(spark, folder, user).groupBy("transaction_date", "branch_name").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per known user: admin status, grants and visible wide-table rows."""
    return security.access_audit(_gold(spark, folder), read_table(spark, folder, GRANTS), read_table(spark, folder, LEVELS))


def stale_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Grants that name no branch of the wide table."""
    return security.stale_grants(_gold(spark, folder), read_table(spark, folder, GRANTS))
