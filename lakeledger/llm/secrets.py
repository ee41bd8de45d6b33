"""Finding credentials in texts, also those that only show through their company.

Clear findings (assigned passwords and tokens, access key ids, long hex runs)
are reported wherever they stand. Weak candidates (a login name, a bare random
string, an endpoint address) are everywhere in ordinary text; they are reported
only where a complementary part stands within a scope of characters before or behind them.
Everything runs as column functions and joins.

Spans are counted in code points, the end exclusive. Null and empty texts have
none. Repeated rows each get their own result; an empty table gives an empty one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.columns import let, table
from lakeledger.streaming.storage import stored

#: Two parts belong together if at most so many characters lie between them.
SCOPE = 200


class Kind(NamedTuple):
    name: str
    #: What the part is to a credential: its "id", its "secret" or its "endpoint".
    role: str
    pattern: str
    #: The group that must have ``least`` characters or more.
    group: int = 0
    least: int = 1


_VALUE = r"""["']?\x20*[:=]\x20*["']?"""

CLEAR = (
    Kind("assign", "secret", rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", 2, 8),
    Kind("access", "id", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", "secret", r"[0-9a-f]{32,}", 0, 32),
)

WEAK = (
    Kind("login", "id", rf"(?i)\b(user|username|login|account|client_?id){_VALUE}([A-Za-z0-9_.@-]+)", 2, 3),
    Kind("random", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"),
    Kind("endpoint", "endpoint", r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+"""),
)

#: A part of the left role is completed by one of the right roles.
COMPLEMENTS = {"secret": ("id", "endpoint"), "id": ("secret",), "endpoint": ("secret",)}

_SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"


def spans(text: Column, kind: Kind, rank: int) -> Column:
    """Leftmost matches of a kind that do not overlap, as ``(start, rank, end)``.

    The text between matches gives their places: match k starts after k + 1
    pieces and k matches.
    """
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    lengths = F.struct(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("match"),
        F.transform(held, F.length).alias("held"))

    def places(x: Column) -> Column:
        def step(done: Column, k: Column) -> Column:
            start = done["at"] + x["gap"][k]
            end = start + x["match"][k]
            found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))).cast(_SPAN)
            return F.struct(end.alias("at"), F.when(
                x["held"][k] >= kind.least, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(x["match"]) - 1), begin, step, lambda done: done["found"])

    return F.when(text.rlike(kind.pattern), let(lengths, places)).otherwise(F.array().cast(_SPAN))


def label(found: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in CLEAR + WEAK))
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts (``row, start, rank, end``) that a complementary part completes.

    An interval join: each part is in all bins of ``scope`` characters from its
    start to ``scope`` behind its end, so parts that belong together share one.
    Parts of a kind do not overlap, so a bin holds few.
    """
    kinds = CLEAR + WEAK
    roles = F.array(*(F.lit(k.role) for k in kinds))
    wanted = F.array(*(F.array(*map(F.lit, COMPLEMENTS[k.role])) for k in kinds))
    bins = F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope) + 1))
    weak = parts.where(F.col("rank") >= len(CLEAR)).select("row", "start", "rank", "end", bins.alias("bin"))
    other = parts.select(
        F.col("row").alias("o_row"), F.col("start").alias("o_start"), F.col("end").alias("o_end"),
        roles[F.col("rank")].alias("o_role"), bins.alias("o_bin"))
    near = ((F.col("row") == F.col("o_row")) & (F.col("bin") == F.col("o_bin"))
            & (F.col("o_start") - F.col("end") <= scope) & (F.col("start") - F.col("o_end") <= scope)
            & F.array_contains(wanted[F.col("rank")], F.col("o_role")))
    return weak.join(other, near, "left_semi").drop("bin").distinct()


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``clear`` and ``linked`` spans as arrays of ``(start, rank, end)``."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
        F.concat(*(spans(body, k, i) for i, k in enumerate(CLEAR))).alias("clear"),
        F.concat(*(spans(body, k, i + len(CLEAR)) for i, k in enumerate(WEAK))).alias("weak")), "secret-parts")
    parts = found.where(F.size("weak") > 0).select("row", F.inline(F.concat("clear", "weak")))
    linked = linked_parts(parts).groupBy("row").agg(
        F.collect_list(F.struct("start", "rank", "end")).alias("linked"))
    return found.join(linked, "row", "left").select(
        F.col("key").alias(key), "clear", F.coalesce("linked", F.array().cast(_SPAN)).alias("linked"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    of = lambda rank: F.size(F.filter("clear", lambda s: s["rank"] == rank)).cast("long")
    return scan(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", *(of(i).alias(f"n_{k.name}") for i, k in enumerate(CLEAR)),
        F.sha2(label(F.col("clear")), 256).alias("base_sha256"),
        label(F.concat("clear", "linked")).alias("spans"))
