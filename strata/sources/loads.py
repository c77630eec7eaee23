"""Tables that grow load by load, each load counted exactly once.

A load first writes its rows into a folder of its own and then puts one line
into the table's record. Only recorded folders are read. So a load that broke
off leaves nothing behind that counts, and is simply run again; earlier rows
are never rewritten. Records are numbered, and each number can be taken only
once, which keeps two jobs from recording loads on top of the same state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import write_once

RECORD = "number int, part string, folder string, rows bigint, total bigint, replaces boolean"

# Streamed loads that are read together before they are merged into one.
MOST_LOADS = 24


@dataclass(frozen=True)
class Load:
    """One finished load: its part of the table, the rows it added and how many were stored after it.

    A load that ``replaces`` holds all rows of the loads before it.
    """

    number: int
    part: str
    folder: str
    rows: int
    total: int
    replaces: bool = False


class LoadedTable:
    """A table in a folder of shared storage, with the record of its loads."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        try:
            found = spark.read.schema(RECORD).json(f"{self.path}/loads").orderBy("number").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            found = []
        self.loads = [Load(**r.asDict()) for r in found]

    def live(self) -> list[Load]:
        """The loads whose rows count: the last one that replaced all others, and those after it."""
        first = max((i for i, load in enumerate(self.loads) if load.replaces), default=0)
        return [load for load in self.loads[first:] if load.rows]

    def read(self, part: str | None = None) -> DataFrame:
        """All stored rows, or those that loads of one part added."""
        folders = [f"{self.path}/rows/{load.folder}" for load in self.live() if part in (None, load.part)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def has(self, part: str) -> bool:
        return any(load.part == part for load in self.loads)

    def append(self, rows: DataFrame, part: str, replaces: bool = False) -> Load:
        """Store rows as a load of ``part`` and record it.

        Raises if another job recorded a load since this table was opened; open
        it anew and repeat the load then.
        """
        folder, seen = uuid.uuid4().hex, Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path}/rows/{folder}")
        n, before = seen.get.get("rows", 0), self.loads[-1] if self.loads else None
        load = Load(
            number=before.number + 1 if before else 1,
            part=part,
            folder=folder,
            rows=n,
            total=n if replaces or not before else before.total + n,
            replaces=replaces,
        )
        write_once(self.spark, f"{self.path}/loads/{load.number:09d}.json", json.dumps(asdict(load)))
        self.loads.append(load)
        return load

    def append_batch(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Append one micro-batch of a streaming query, once.

        A batch that was stored before the query broke off is recognised by its
        query and number when it comes again. Past ``MOST_LOADS`` loads, all
        are put through ``merge`` and stored as one, so their number stays small.
        """
        part = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        if not self.has(part):
            self.append(rows, part)
        if len(self.live()) > MOST_LOADS:
            self.append(merge(self.read()), "merged", replaces=True)

    def append_missing(self, rows: DataFrame, part: str, keys: list[str]) -> Load:
        """Append the rows of one part that the table lacks by ``keys``, each key once.

        Rows with the same key must always arrive under the same part, so only
        that part is read. Key columns must not be NULL.
        """
        new = rows.dropDuplicates(keys)
        if any(load.part == part for load in self.live()):
            new = new.join(self.read(part).select(*keys), keys, "left_anti")
        return self.append(new, part)
