"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """A row's fold, from a checksum of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(folds))


def sample_keys(rows: DataFrame, key: str, most: int) -> list[int]:
    """At most ``most`` ids, the same ones whatever the order of the rows."""
    chosen = rows.where(F.col(key).isNotNull()).select(key).orderBy(F.xxhash64(key), key).limit(most)
    return [r[0] for r in chosen.collect()]
