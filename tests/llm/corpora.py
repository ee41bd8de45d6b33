"""Small texts that tests build, odd ones among them, and plain ways to read them."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Odd texts: nothing, white space, no letters, no spaces, other scripts, very long ones.
ODD = [None, "", " ", "\n\n\t \r\n", "!!! ???", "a", "a" * 30_000, "é日本 😀́ ½ ② x  y \x1c z",
       "one two\n\none two\n one two", "word " * 5_000, "\x00 \x7f ▁ ﻿", "The THE the"]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def plain_words(text: str | None) -> list[str]:
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng: random.Random, n: int) -> str:
    """Made-up prose of ``n`` words with a few line breaks."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vor", "é", "ün"]
    stops = ["the", "of", "and", "to", "in"]
    make = lambda: rng.choice(stops) if rng.random() < 0.3 else "".join(rng.choice(syllables) for _ in range(rng.randint(2, 4)))
    return "".join(make() + ("\n" if rng.random() < 0.05 else " ") for _ in range(n)).strip()


def table(spark, texts: list[str | None]):
    """Documents with ids from 0, and columns whose names clash with results."""
    return spark.createDataFrame(
        [(i, t, "x", -1.0, None) for i, t in enumerate(texts)],
        "doc_id bigint, text string, kept string, score double, n_words int")
