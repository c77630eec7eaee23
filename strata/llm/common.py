"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the session's shared folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives the
    optimizer the real size of the table. The files stay until the folder is
    cleaned by its owner, because the returned table is read lazily.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """Ids and texts (first and second column) in blocks of about ``size`` bytes, or one longer text."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.column(0).slice(at, stop - at), texts.slice(at, stop - at).to_pylist()
            at = stop


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted record batches so that no group is cut in two.

    Yields tables with the first row of every group and the table's length.
    Rows must arrive sorted by ``keys`` (64-bit integers without NULL).
    """
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is None or last != tuple(int(c[0]) for c in columns)
        last = tuple(int(c[-1]) for c in columns)
        starts = np.flatnonzero(change)
        if not len(starts):
            rest.append(batch)
            continue
        cut = int(starts[-1])
        done = pa.Table.from_batches([*rest, batch.slice(0, cut)])
        rest = [batch.slice(cut)]
        if done.num_rows:
            yield done, group_bounds(done, keys)
    if rest:
        done = pa.Table.from_batches(rest)
        yield done, group_bounds(done, keys)


def group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    change[0] = True
    for k in keys:
        c = table.column(k).to_numpy()
        change[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(change), table.num_rows)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has two integer columns, ``a`` and ``b``. Returns ``node`` and
    ``component`` (the smallest node that can be reached) for every node that
    has an edge to another one. Edges are rewired to ever smaller neighbours
    until each node points straight at its component, which takes a number of
    steps that grows with the logarithm of the longest path. No step gathers
    the neighbours of a node in one place.
    """
    pairs = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "components",
    )
    seen = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = now
        least = pairs.groupBy("hi").agg(F.min("lo").alias("root"))
        near = (
            pairs.join(least, "hi")
            .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("root").alias("lo"))
            .where("hi <> lo")
            .distinct()
        )
        above = near.groupBy("hi").agg(F.min("lo").alias("root")).withColumnRenamed("hi", "lo")
        pairs = stored(
            near.join(above, "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo")).distinct(), "components"
        )
