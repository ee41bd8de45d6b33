"""Near-duplicate documents, repeated lines and benchmark passages against plain comparisons."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from lakeledger.llm import decontaminate, grouping, near_duplicates
from tests.llm.corpora import ODD, plain_words, prose, table


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    from tests.llm.corpora import words

    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def copies():
    """Texts with exact copies and chains of copies that differ more and more."""
    rng, texts = random.Random(3), list(ODD)
    for _ in range(12):
        words = prose(rng, 150).split(" ")
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = "edited"
    return texts


def test_groups_equal_all_pairs(spark, copies):
    sets = [shingles(t) for t in copies]
    for percent in (80, 85):
        links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        least = smallest_reachable(range(len(sets)), links)
        found = near_duplicates.groups(table(spark, copies), percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
            i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_one_of_each_group_keeps_rows_without_id(spark, copies):
    docs = table(spark, copies)
    both = docs.unionByName(docs.limit(3).selectExpr("null doc_id", "text", "kept", "score", "n_words"))
    kept = near_duplicates.one_of_each_group(both)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 3
    assert kept.count() < both.count()
    assert near_duplicates.groups(docs.limit(0)).count() == 0


def test_large_cells_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(grouping, "CELL_ROWS", 64)
    members = spark.range(600).selectExpr("7L key", "id node")
    cells = grouping.in_cells(members)
    assert cells.groupBy("cell").count().agg({"count": "max"}).first()[0] < 300

    def next_to_it(rows):
        node = rows.column("node").to_numpy()
        return lambda i, j: np.abs(node[i] - node[j]) == 1

    found = grouping.components(grouping.links_in_cells(cells, next_to_it))
    assert found.count() == 600 and found.select("component").distinct().count() == 1


def test_unlinked_rows_are_compared_once_with_each_group():
    """Comparing cells one after another would take as many calls as there are cells."""
    cell, group, calls = np.repeat(np.arange(500), 20), np.tile(np.arange(20) % 2, 500), []

    def linked(i, j):
        calls.append(len(i))
        return group[i] == group[j]

    i, j = grouping.spanning_links(cell, linked)
    assert len(i) == 500 * 18 and (cell[i] == cell[j]).all() and (group[i] == group[j]).all()
    assert len(calls) <= 20


@pytest.mark.parametrize("block", [32_000_000, 200])
def test_passages_equal_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    rng = random.Random(9)
    items = [(str(i), prose(rng, n)) for i, n in enumerate([40, 30, 13, 12, 3])] + [("null", None), (None, prose(rng, 20)), ("0", "ka")]
    part = lambda k, a, b: " ".join(items[k][1].split()[a:b])
    texts = [*ODD, part(0, 3, 17), prose(rng, 50) + " " + part(0, 0, 12), part(3, 0, 12).upper(), part(6, 0, 20),
             prose(rng, 400) + " " + part(1, 5, 25) + " " + part(0, 10, 30), part(2, 0, 13) + " " + part(2, 0, 13)]
    spans = {}
    for name, text in items:
        w = plain_words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            spans.setdefault(tuple(w[i:i + size]), set()).add(name)
    expected = {}
    for k, text in enumerate(texts):
        w, hit, names = plain_words(text), set(), set()
        for size in {len(s) for s in spans}:
            for i in range(len(w) - size + 1):
                if found := spans.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found - {None}
        expected[k] = (len(w), sorted(hit), sorted(names))
    found = decontaminate.search(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, sorted(r.hit_words), sorted(r.hit_items)) for r in found.collect()} == expected


def test_clean_rows_stay_as_they_are(spark):
    docs, benchmark = table(spark, ODD), spark.createDataFrame([], "item_id string, text string")
    assert sorted(map(str, decontaminate.remove_contaminated(docs, benchmark).collect())) == sorted(map(str, docs.collect()))
