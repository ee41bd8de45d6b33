"""Rule-based text quality: one projection of counts, ratios and thresholds.

The table of rules is data. It is compiled into column expressions, so Spark
reads the texts once, without a shuffle and without user functions.

Stop words are asked for only in texts of a language whose stop words are known:
not where another language is given, nor where many words have letters that those
languages do not use.

Null and empty texts have no words and are not kept. Repeated rows each get
their own verdict; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.columns import SPACES, let, table, total, without

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Very frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "for", "with", "on",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "des", "ist",
    "le", "la", "les", "et", "un", "une", "du", "que", "est", "pour",
    "el", "los", "de", "y", "en", "se", "del", "las", "por", "con",
)
#: The languages of these words, and a letter that none of them uses.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
OTHER_LETTER = r"[\p{L}&&[^a-zA-ZªºßẞäöüÄÖÜàâæçéèêëîïôœùûÿÀÂÆÇÉÈÊËÎÏÔŒÙÛŸáíñóúÁÍÑÓÚ]]"


class Rule(NamedTuple):
    """A text passes if ``low <= of / per <= high``; a ratio over nothing passes."""

    name: str
    of: str
    per: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.3),
    Rule("stop_words_per_word", "n_stop_words", "n_known_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.3),
    Rule("shouted_words", "n_shouted_words", "n_words", 0.0, 0.5),
    Rule("cut_off_lines", "n_cut_lines", "n_lines", 0.0, 0.5),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``WINDOW`` words that occur twice or more in the text."""

    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))).cast("long")))

    def twice(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def count(run: Column) -> Column:
        ordered = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(run)) == F.size(run), F.lit(0).cast("long")).otherwise(
            let(let(ordered, lambda o: F.sort_array(twice(o))), covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)


def text_counts(docs: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """Adds the counts that rules use to each row; columns of the same names are replaced.

    ``n_known_words`` is ``n_words`` in a language whose stop words are known, else 0.
    ``language`` names a column of language codes, if there is one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    frame = docs.withColumns({"_words": words, "_lines": lines})
    code = F.lower(F.substring(F.btrim(F.col(language)), 1, 2)) if language else F.lit(None).cast("string")
    strange = F.when(body.rlike(OTHER_LETTER), F.size(F.filter("_words", lambda w: w.rlike(OTHER_LETTER)))).otherwise(0)
    known = F.coalesce(code.isin(*STOP_WORD_LANGUAGES), F.lit(True)) & (10 * strange <= F.size("_words"))
    counts = {
        "n_words": F.size("_words"),
        "n_known_words": F.when(known, F.size("_words")).otherwise(0),
        "word_chars": F.length(without(body, SPACES)),
        "n_symbols": F.length(body) - F.length(without(body, SYMBOLS)),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_cut_lines": F.size(F.filter("_lines", lambda x: x.endswith("...") | x.endswith("…"))),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))),
        "n_shouted_words": F.size(F.filter("_words", lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w))),
    }
    return frame.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_words", "_lines")


def passes(rule: Rule) -> Column:
    of, per = F.col(rule.of), F.col(rule.per)
    return (per == 0) | ((of >= rule.low * per) & (of <= rule.high * per))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 20,
          max_repeat_percent: int = 30, language: str | None = None) -> DataFrame:
    """Adds the counts, ``base_failed``, ``broken_rules`` (names, in table order) and ``kept``."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(~passes(r), F.lit(r.name)) for r in rules)))
    return (text_counts(docs, text, language).withColumns({"base_failed": failed, "broken_rules": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(docs, language="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"))
