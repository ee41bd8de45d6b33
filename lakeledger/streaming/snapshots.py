"""Versioned snapshots of a mutable table on plain Parquet.

Parquet cannot be overwritten while it is being read, and a rewrite is not
atomic. A :class:`SnapshotStore` therefore writes every new state of a
dimension into its own version folder ``v=<n>.<attempt>``; a version
counts once one attempt's ``_SUCCESS`` marker exists, which Spark's committer
writes only after every file is in place. An attempt that died half-way is
never read and never deleted; the next attempt writes beside it. Readers
take the highest complete version, so they see a delivery fully applied or
not at all.

Version numbers are the streaming batch ids of the load that writes them.
A replayed batch finds its version already complete and leaves it alone:
the version was computed from the same input and the same previous version,
so it is already the right answer. This makes the non-idempotent
current-row upsert safe to replay.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeledger.streaming import storage

PREFIX = "v="


@dataclass(frozen=True)
class SnapshotStore:
    path: str
    schema: StructType

    def _complete(self, spark: SparkSession) -> dict[int, str]:
        """Complete versions: number -> folder of its first complete attempt."""
        out: dict[int, str] = {}
        for marker in storage.glob(spark, f"{self.path}/{PREFIX}*/{storage.SUCCESS}"):
            name = marker.rstrip("/").split("/")[-2]
            number = int(name[len(PREFIX):].split(".")[0])
            out.setdefault(number, f"{self.path}/{name}")
        return out

    def has(self, spark: SparkSession, version: int) -> bool:
        return version in self._complete(spark)

    def latest(self, spark: SparkSession, before: int | None = None) -> str | None:
        """Folder of the highest complete version (below ``before`` if given)."""
        done = self._complete(spark)
        numbers = [v for v in done if before is None or v < before]
        return done[max(numbers)] if numbers else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest complete version (older than ``before`` when given);
        an empty table when there is none."""
        folder = self.latest(spark, before)
        if folder is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(folder)

    def write(self, df: DataFrame, version: int) -> None:
        """Writes ``df`` as a new attempt of ``version``; never overwrites."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{PREFIX}{version:08d}.{uuid.uuid4().hex[:8]}")
