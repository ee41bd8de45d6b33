"""Compliance reviews against plain versions, on payments and contacts made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lakeledger.plans import compliance
from lakeledger.plans.silver import Silver, typed_feed
from lakeledger.spec import CUSTOMERS
from tests.conftest import folder

FIRST = dt.date(2024, 1, 1)


def plain_alerts(rows, threshold, days):
    """Marks every day of each suspicious period, then joins periods that share one."""
    out = []
    for customer in {r[0] for r in rows if r[0] is not None}:
        own = [r for r in rows if r[0] == customer and r[3] is not None and abs(r[3]) < threshold]
        periods = []
        for end in sorted({r[2] for r in own}):
            begin = end - dt.timedelta(days - 1)
            if sum(abs(r[3]) for r in own if begin <= r[2] <= end) >= threshold:
                if periods and begin <= periods[-1][1]:
                    periods[-1][1] = end
                else:
                    periods.append([begin, end])
        for begin, end in periods:
            inside = [r for r in own if begin <= r[2] <= end]
            out.append((customer, min(r[2] for r in inside), max(r[2] for r in inside), len(inside),
                        len({r[1] for r in inside}), sum(abs(r[3]) for r in inside)))
    return sorted(out)


def test_split_sums(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.randint(1, 5), FIRST + dt.timedelta(rng.randint(0, 90)),
             rng.choice([None, Decimal(rng.randint(-1200, 1200))])) for _ in range(400)]
    payments = spark.createDataFrame(rows, "customer_id int, account_id int, transaction_date date, amount decimal(18,2)")
    for threshold, days in ((1000, 7), (3000, 7), (2500, 3)):
        want = plain_alerts(rows, threshold, days)
        assert want and sorted(map(tuple, compliance.split_sums(payments, threshold, days).collect())) == want


def test_alerts_of_a_landed_folder(spark):
    s = Silver(spark, folder("sf0.001"))
    owner = {r["account_id"]: r["customer_id"] for r in s.accounts.collect()}
    rows = [(owner.get(r["account_id"]), r["account_id"], r["transaction_date"], r["amount"]) for r in s.transactions.collect()]
    assert sorted(map(tuple, compliance.structuring_alerts(spark, folder("sf0.001")).collect())) == plain_alerts(rows, 10_000, 7)


def plain_groups(pairs):
    group = {}

    def top(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for node, value in pairs:
        # Nodes sort before values, so the smallest node stays on top.
        a, b = sorted((top((1, value)), top((0, node))))
        group[b] = a
    return {node: top((0, node))[1] for node, _ in pairs}


def test_long_chains_and_common_values_connect(spark):
    order = random.Random(2).sample(range(60), 60)
    chain = [(x, f"link {i}") for i, pair in enumerate(zip(order, order[1:])) for x in pair]
    pairs = chain + [(i, "everyone") for i in range(100, 400)] + [(500, "alone"), (501, None)]
    uses = spark.createDataFrame(pairs + pairs[:30], "id int, value string")
    found = {r["id"]: r["group_id"] for r in compliance.connected(uses, "id", "value").collect()}
    want = plain_groups([p for p in pairs if p[1]])
    assert found == {k: v for k, v in want.items() if k != 500} and set(found.values()) == {0, 100}


def test_identity_groups_of_a_landed_folder(spark):
    pairs, ids = [], set()
    for r in typed_feed(spark, folder("odd"), CUSTOMERS).collect():
        if r["customer_id"] is None:
            continue
        ids.add(r["customer_id"])
        email, digits = (r["email"] or "").strip(" ").lower(), "".join(c for c in r["phone"] or "" if c in "0123456789")
        pairs += [(r["customer_id"], "e" + email)] * bool(email) + [(r["customer_id"], "p" + digits[-10:])] * (len(digits) >= 10)
    want = {i: i for i in ids} | plain_groups(pairs)
    found = {r["customer_id"]: r for r in compliance.customer_identity_groups(spark, folder("odd")).collect()}
    assert {k: r["group_id"] for k, r in found.items()} == want
    assert all(r["group_size"] == list(want.values()).count(r["group_id"]) for r in found.values())
