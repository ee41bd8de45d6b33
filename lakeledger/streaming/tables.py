"""Tables of replaceable parts on plain Parquet.

A :class:`PartTable` keeps each part (a day of the fact, a hash bucket of a dimension) in
folders of its own, and a log with one small file for each commit, which names the folders
of every part. A load writes new folders only for the parts that it touches and then
adds its log file in one step. Readers take the newest log file: they see a commit fully or
not at all, an attempt that died is never read, and untouched parts keep their files.

Folders that a commit replaced are removed after the switch if this object wrote them;
:meth:`PartTable.unused` lists those of earlier runs, for a retention job to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.streaming import storage

PART = "part"


@dataclass
class PartTable:
    path: str
    ddl: str
    _made: set[str] = field(default_factory=set)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def state(self, spark: SparkSession) -> dict:
        """The newest commit: its ``number``, the ``parts`` and what else the load noted."""
        names = [n for n in storage.list_names(spark, f"{self.path}/log") if n.endswith(".json")]
        if not names:
            return {"number": -1, "parts": {}}
        return json.loads(storage.read_text(spark, f"{self.path}/log/{names[-1]}"))

    def folders(self, spark: SparkSession, parts: set[str] | None = None, after: int = -2) -> list[str]:
        """Folders of the named parts (or all) that changed in a commit later than ``after``."""
        return [f"{self.path}/{folder}" for part, held in self.state(spark)["parts"].items()
                if (parts is None or part in parts) and held["changed"] > after for folder in held["folders"]]

    def read(self, spark: SparkSession, parts: set[str] | None = None, after: int = -2) -> DataFrame:
        """Rows of the parts that :meth:`folders` names."""
        folders = self.folders(spark, parts, after)
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame) -> dict[str, str]:
        """Writes rows by their column ``part``, unseen by readers; gives the new folder of each part.

        Adaptive execution cuts a large part into several files and joins small ones.
        """
        spark, attempt = df.sparkSession, f"data/{uuid.uuid4().hex}"
        columns = [c.name for c in self.schema]
        df.select(*columns, PART).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.path}/{attempt}")
        found = {n.split("=", 1)[1]: f"{attempt}/{n}" for n in storage.list_names(spark, f"{self.path}/{attempt}") if "=" in n}
        self._made.update(found.values())
        return found

    def commit(self, spark: SparkSession, number: int, parts: dict[str, str], replace: bool = True, **notes) -> None:
        """Makes written parts visible, in place of the old ones or beside them. The first commit of a number stays."""
        before = self.state(spark)["parts"]
        now = before | {part: {"changed": number, "folders": [*([] if replace or part not in before else before[part]["folders"]), folder]}
                        for part, folder in parts.items()}
        first = storage.write_text(spark, f"{self.path}/log/{number:010d}.json", json.dumps({"number": number, "parts": now, **notes}))
        if first and replace:
            for part in parts.keys() & before.keys():
                for folder in self._made.intersection(before[part]["folders"]):
                    storage.remove_made(spark, f"{self.path}/{folder}")
                    self._made.discard(folder)

    def unused(self, spark: SparkSession) -> list[str]:
        """Folders that no part of the newest commit needs."""
        return sorted(set(storage.glob(spark, f"{self.path}/data/*/{PART}=*"))
                      - {storage.qualified(spark, f) for f in self.folders(spark)})

    def files(self, spark: SparkSession) -> DataFrame:
        """Data files of each part."""
        folders = {storage.qualified(spark, f): part for part in self.state(spark)["parts"] for f in self.folders(spark, {part})}
        return spark.createDataFrame([(part, len([n for n in storage.list_names(spark, f) if n.endswith(".parquet")]))
                                      for f, part in folders.items()], "part string, files int").groupBy("part").agg(
            F.sum("files").cast("int").alias("files"))
