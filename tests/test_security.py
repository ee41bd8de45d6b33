"""Row filter and name mask policy cases on a small wide table.

User names and grants below are made up for the test.
"""

from __future__ import annotations

import os

from lakeledger.operators import security

GOLD = "customer_id int, first_name string, last_name string, branch_name string, amount int"
ROWS = [
    (1, "Ada", "One", "North", 1), (1, "Ada", "One", "North", 2), (2, "Bo", None, "South", 3),
    (3, "Cy", "Three", "Southeast", 4), (4, None, "Four", None, 5), (5, "Ed", "Five", "north", 6),
]
GRANTS = [
    ("auditor", "*"), ("manager", "South"), ("teller", "North"), ("teller", "North"),
    ("contractor", "North"), ("analyst", None), ("clerk", "South "),
]
LEVELS = [("auditor", "admin"), ("manager", "admin"), ("teller", "staff"), ("clerk", "Admin "), ("analyst", None)]


def _tables(spark):
    gold = spark.createDataFrame(ROWS, GOLD)
    grants = spark.createDataFrame(GRANTS, "user_name string, branch_name string")
    levels = spark.createDataFrame(LEVELS, "user_name string, access_level string")
    return gold, grants, levels


def test_row_filter_cases(spark):
    gold, grants, _ = _tables(spark)

    def seen(user):
        return sorted(r["amount"] for r in security.row_filter(gold, grants, user).collect())

    assert seen("auditor") == [1, 2, 3, 4, 5, 6]  # '*' includes the NULL branch
    assert seen("manager") == [3]
    assert seen("teller") == [1, 2]  # repeated grant shows each row once; case matters
    assert seen("contractor") == [1, 2]
    assert seen("analyst") == []  # a NULL grant grants nothing
    assert seen("clerk") == []  # spaces matter
    assert seen("stranger") == []


def test_mask_cases(spark):
    gold, _, levels = _tables(spark)
    for user, clear in (("auditor", True), ("manager", True), ("teller", False), ("clerk", False),
                        ("analyst", False), ("stranger", False)):
        rows = security.column_mask(gold, levels, user).collect()
        assert len(rows) == len(ROWS)
        if clear:
            assert [r["first_name"] for r in rows] == [r[1] for r in ROWS]
        else:
            assert all(r["first_name"] == "*" and r["last_name"] == "*" for r in rows)
            assert [r["amount"] for r in rows] == [r[4] for r in ROWS]


def test_secure_rows_and_audit(spark):
    gold, grants, levels = _tables(spark)
    teller = security.secure_rows(gold, grants, levels, "teller").collect()
    assert sorted(r["amount"] for r in teller) == [1, 2] and {r["first_name"] for r in teller} == {"*"}
    audit = {r["user_name"]: r for r in security.access_audit(gold, grants, levels).collect()}
    assert audit["auditor"]["visible_rows"] == 6 and audit["auditor"]["all_branches"]
    assert audit["teller"]["grants"] == 1 and audit["teller"]["visible_rows"] == 2
    assert audit["analyst"]["grants"] == 0 and not audit["clerk"]["is_admin"]
    stale = {(r["user_name"], r["branch_name"]): r["near_match"] for r in security.stale_grants(gold, grants).collect()}
    assert stale == {("analyst", None): False, ("clerk", "South "): True}


def test_sql_view_sees_grant_changes_on_next_query(spark, scratch_dir):
    gold, grants, levels = _tables(spark)
    me = spark.sql("SELECT current_user()").first()[0]
    names = {}
    for name, df in (("gold", gold), ("grants", spark.createDataFrame([(me, "North")], grants.schema)),
                     ("levels", spark.createDataFrame([(me, "staff")], levels.schema))):
        path = os.path.join(scratch_dir, name)
        df.write.parquet(path)
        names[name] = f"policy_{name}"
        spark.sql(f"CREATE TABLE {names[name]} USING parquet LOCATION '{path}'")
    try:
        security.create_secure_view(spark, "secure_gold", names["gold"], names["grants"], names["levels"])
        first = spark.table("secure_gold").collect()
        assert sorted(r["amount"] for r in first) == [1, 2] and {r["first_name"] for r in first} == {"*"}
        spark.sql(f"INSERT INTO {names['grants']} VALUES ('{me}', 'Southeast')")
        spark.sql(f"INSERT INTO {names['levels']} VALUES ('{me}', 'admin')")
        second = spark.table("secure_gold").collect()
        assert sorted(r["amount"] for r in second) == [1, 2, 4] and "Ada" in {r["first_name"] for r in second}
    finally:
        spark.sql("DROP VIEW IF EXISTS secure_gold")
        for n in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {n}")
