"""Per-user row filters and column masks over the wide table.

Policies live in two small metadata tables read at query time, so a changed
grant shows on the very next query:

* ``access_grants(user_name, branch_name)``: a user sees wide-table rows of
  each granted branch (exact text match); ``*`` grants every row, including
  rows with no branch. A NULL grant grants nothing; repeats count once; a
  user with no grant sees no rows, admins included.
* ``access_levels(user_name, access_level)``: a user is admin only with a row
  whose level is exactly ``admin``; everyone else sees ``*`` for customer
  names, even where the name is NULL, so length and presence do not leak.

The filter is one broadcast-hash left join of the wide table to the user's
distinct grants (bounded by the number of branches) plus a scalar EXISTS for
the ``*`` grant, so the wide table is read once and never shuffled.

These are query-time views, not a security boundary: anyone who can read the
underlying files bypasses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.enrich import broadcast_if_small
from lakeledger.streaming.storage import stored

ALL_BRANCHES = "*"
ADMIN = "admin"
MASK = "*"
MASKED_COLUMNS = ("first_name", "last_name")


def user_grants(grants: DataFrame, user: str | Column) -> DataFrame:
    """The distinct non-NULL branch grants of one user."""
    u = F.lit(user) if isinstance(user, str) else user
    return grants.filter((F.col("user_name") == u) & F.col("branch_name").isNotNull()).select("branch_name").distinct()


def is_admin(levels: DataFrame, user: str | Column) -> Column:
    """Scalar: the user has a level row that is exactly 'admin'."""
    u = F.lit(user) if isinstance(user, str) else user
    return levels.filter((F.col("user_name") == u) & (F.col("access_level") == ADMIN)).exists()


def row_filter(gold: DataFrame, grants: DataFrame, user: str | Column, col: str = "branch_name") -> DataFrame:
    """Rows of ``gold`` the user's branch grants allow, unchanged, repeats kept."""
    mine = user_grants(grants, user)
    star = mine.filter(F.col("branch_name") == ALL_BRANCHES).exists()
    named = broadcast_if_small(mine.withColumnRenamed("branch_name", "_granted").withColumn("_ok", F.lit(True)))
    joined = gold.join(named, gold[col] == F.col("_granted"), "left")
    return joined.filter(star | F.col("_ok").isNotNull()).select(*gold.columns)


def column_mask(df: DataFrame, levels: DataFrame, user: str | Column, cols: tuple[str, ...] = MASKED_COLUMNS) -> DataFrame:
    """``df`` with ``cols`` replaced by '*' unless the user is admin."""
    admin = is_admin(levels, user)
    return df.select(
        *[F.when(admin, F.col(c)).otherwise(F.lit(MASK)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def secure_rows(gold: DataFrame, grants: DataFrame, levels: DataFrame, user: str | Column) -> DataFrame:
    """The wide table as one user may see it: row filter, then name mask."""
    return column_mask(row_filter(gold, grants, user), levels, user)


def create_secure_view(spark: SparkSession, view: str, gold_table: str, grants_table: str, levels_table: str,
                       user: str | None = None, temporary: bool = False) -> None:
    """A SQL view applying both policies for the session's ``current_user()``, or for a ``user`` that a shared session names.

    The policies are subqueries over the metadata tables, so every query of
    the view sees the grants as they are at that moment.
    """
    cols = spark.table(gold_table).columns
    who = "current_user()" if user is None else "'" + user.replace("\\", "\\\\").replace("'", "\\'") + "'"
    select = ",\n  ".join(
        f"CASE WHEN EXISTS (SELECT 1 FROM {levels_table} l WHERE l.user_name = {who} "
        f"AND l.access_level = '{ADMIN}') THEN g.{c} ELSE '{MASK}' END AS {c}"
        if c in MASKED_COLUMNS
        else f"g.{c}"
        for c in cols
    )
    spark.sql(
        f"""CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {view} AS
SELECT
  {select}
FROM {gold_table} g
WHERE EXISTS (SELECT 1 FROM {grants_table} a
              WHERE a.user_name = {who} AND a.branch_name = '{ALL_BRANCHES}')
   OR g.branch_name IN (SELECT a.branch_name FROM {grants_table} a
                        WHERE a.user_name = {who} AND a.branch_name IS NOT NULL)"""
    )


def access_audit(gold: DataFrame, grants: DataFrame, levels: DataFrame) -> DataFrame:
    """Per known user: admin status, grants, '*' grant and visible row count."""
    users = grants.select("user_name").unionByName(levels.select("user_name")).distinct()
    admin = levels.groupBy("user_name").agg(F.max(F.coalesce(F.col("access_level") == ADMIN, F.lit(False))).alias("is_admin"))
    mine = grants.filter(F.col("branch_name").isNotNull()).select("user_name", "branch_name").distinct()
    per_user = mine.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("grants"), F.max(F.col("branch_name") == ALL_BRANCHES).alias("all_branches")
    )
    per_branch = broadcast_if_small(gold.groupBy("branch_name").agg(F.count(F.lit(1)).alias("_rows")))
    named_rows = mine.join(per_branch, "branch_name", "inner").groupBy("user_name").agg(
        F.sum("_rows").alias("_named")
    )
    total = per_branch.select(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()
    out = users.join(admin, "user_name", "left").join(per_user, "user_name", "left").join(named_rows, "user_name", "left")
    all_b = F.coalesce(F.col("all_branches"), F.lit(False))
    return out.select(
        "user_name",
        F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin"),
        F.coalesce(F.col("grants"), F.lit(0)).cast("long").alias("grants"),
        all_b.alias("all_branches"),
        F.when(all_b, total).otherwise(F.coalesce(F.col("_named"), F.lit(0))).cast("long").alias("visible_rows"),
    )


def stale_grants(gold: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants naming no branch of the wide table, so they silently show nothing."""
    names = stored(gold.select("branch_name").filter(F.col("branch_name").isNotNull()).distinct(), "branch-names")
    exact = broadcast_if_small(names.withColumnRenamed("branch_name", "_exact"))
    near = broadcast_if_small(
        names.select(F.upper(F.trim("branch_name")).alias("_near")).distinct().withColumn("_hit", F.lit(True))
    )
    pairs = grants.select("user_name", "branch_name").distinct()
    stale = pairs.join(exact, pairs["branch_name"] == F.col("_exact"), "left_anti").filter(
        F.col("branch_name").isNull() | (F.col("branch_name") != ALL_BRANCHES)
    )
    flagged = stale.join(near, F.upper(F.trim(stale["branch_name"])) == F.col("_near"), "left")
    return flagged.select("user_name", "branch_name", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match"))
