"""Language identification on texts made up from the syllables of invented languages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import languages
from tests.llm.corpora import ODD

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["stre", "ü", "ch"], "cc": ["да", "не", "ка"]}


def made_up(seed: int, n: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    word = lambda name: "".join(rng.choice(SYLLABLES[name]) for _ in range(rng.randint(1, 4)))
    return [(name, " ".join(word(name) for _ in range(rng.randint(2, 60)))) for name in rng.choices([*SYLLABLES], [8, 1, 1], k=n)]


def predict(spark, rows):
    docs = spark.createDataFrame([(i, lang, text, -1.0, "x") for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, lang string, text string, score double, lang_pred string")
    model = languages.train(docs, F.col("doc_id") % 5 != 0)
    return {r["doc_id"]: r for r in languages.identify(docs, model).collect()}


def test_held_out_texts_and_odd_ones(spark):
    rows = made_up(1, 400) + [(None, t) for t in ODD] + [("aa", None)]
    found = predict(spark, rows)
    assert len(found) == len(rows)
    held_out = [i for i in range(0, 400, 5)]
    assert sum(found[i]["lang_pred"] == rows[i][0] for i in held_out) >= 0.97 * len(held_out)
    for i, (_, text) in enumerate(rows):
        has_letter = any(c.isalpha() for c in text or "")
        assert (found[i]["lang_pred"] == languages.UNKNOWN) == (not has_letter), text
        assert 0 <= found[i]["score"] <= 1


@pytest.mark.parametrize("rows", [[], [(None, "some text")], [("aa", None), ("aa", "?!")]])
def test_nothing_to_learn(spark, rows):
    assert all(r["lang_pred"] == languages.UNKNOWN and r["score"] == 0 for r in predict(spark, rows).values())


def test_grams_stay_inside_words_and_texts():
    apart = [dict(zip(*map(list, pair))) for pair in languages.counts(["ab  c", "", None, "AB c!"])]
    assert apart[0] == apart[3] and apart[1] == apart[2] == {}
    # a, b, c; _a, ab, b_, _c, c_; _ab, ab_, _c_; _ab_
    assert sum(apart[0].values()) == 12
