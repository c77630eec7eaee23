"""Near copies among embedding vectors by p-stable hashing and exact cosines.

Normalised vectors are projected on random directions and the projections are
cut into cells of equal width; vectors that share all cells of a table are
compared exactly. The number of tables follows from the wanted recall and from
the number of vectors, so that the work per vector grows slowly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import components, stored, whole_groups

WIDTH = 1.5
SEED = 11
# Vectors of one bucket that are compared in one place; larger buckets are cut into blocks.
BLOCK = 1500


def same_cell(distance: float, width: float = WIDTH) -> float:
    """Chance that two points at this distance share a cell of a random projection."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, and tables, for unrelated vectors to meet rarely and linked ones surely."""
    near, far = same_cell(math.sqrt(2 - 2 * cosine)), same_cell(math.sqrt(2))
    cells = max(1, math.ceil(math.log(20 * max(rows, 2)) / -math.log(far)))
    return cells, math.ceil(math.log(1 - recall) / math.log(1 - near**cells))


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codes(vectors: DataFrame, size: int, cells: int, tables: int) -> DataFrame:
    """Adds ``codes``: one 32-bit cell hash for each table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(SEED)
        lines = random.standard_normal((size, tables * cells))
        shift = random.uniform(0, WIDTH, tables * cells)
        mix = random.integers(1, 2**62, cells) * 2 + 1
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                cell = np.floor((_unit(batch.column(2)) @ lines + shift) / WIDTH).astype(np.int64)
                codes = ((cell.reshape(-1, tables, cells) * mix).sum(axis=2) >> 32).astype(np.int32)
                ends = pa.array(np.arange(len(codes) + 1) * tables, pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "copies", "vector", "codes"])

    return vectors.mapInArrow(run, "id long, copies long, vector array<double>, codes array<int>")


def block_links(ids, copies, unit, codes, table, first, second, cosine) -> Iterator[tuple[int, int, int]]:
    """Links of a block pair: a vector, how many it is linked to here, the smallest id it reaches here.

    A pair that shares several tables counts in the first of them only.
    """
    a = np.flatnonzero(first)
    b = np.flatnonzero(second) if second is not None else a
    near = unit[a] @ unit[b].T >= cosine
    x, y = np.nonzero(np.triu(near, 1) if second is None else near)
    x, y = a[x], b[y]
    if table:
        new = np.concatenate([
            ~(codes[x[i : i + 100_000], :table] == codes[y[i : i + 100_000], :table]).any(axis=1)
            for i in range(0, len(x), 100_000)
        ] or [np.zeros(0, bool)])
        x, y = x[new], y[new]
    if not len(x):
        return
    links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
    root = ids.copy()
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        if (before == root).all():
            break
    for i in np.flatnonzero(links):
        yield int(ids[i]), int(links[i]), int(root[i])


def _compare(members: DataFrame, cosine: float) -> DataFrame:
    keys = ["table", "code", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            rows = []
            for start, stop in zip(bounds, bounds[1:]):
                if stop - start < 2:
                    continue
                part = table.slice(start, stop - start).combine_chunks()
                ids, copies, block = (part.column(c).to_numpy() for c in ("id", "copies", "block"))
                low, high, at = (part.column(c)[0].as_py() for c in ("low", "high", "table"))
                unit = _unit(part.column("vector").combine_chunks())
                codes = part.column("codes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                second = block == high if low != high else None
                rows.extend(block_links(ids, copies, unit, codes, at, block == low, second, cosine))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "links", "root"])

    dealt = members.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "id long, links long, root long")


def vector_copies(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Reads ``vec_id`` and ``embedding`` and returns per row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` (whether that is its
    own). ``recall`` is the chance to find a pair right at the threshold; closer
    pairs are found more surely, and no pair below it is linked.

    Vectors that are NULL, empty, zero, of another length than most, or hold
    NULL or non-finite numbers link with nothing. Equal vectors are compared
    once and all count. A row without ``vec_id`` links with nothing either.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    size = given.where(usable).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 0
    usable = usable & (F.size("vector") == size)
    distinct = stored(
        given.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    cells, tables = table_plan(distinct.count(), cosine, recall)
    coded = stored(_codes(distinct.select("id", "copies", "vector"), size, cells, tables), "vector-codes")
    cell = coded.select("id", F.posexplode("codes").alias("table", "code"))
    shared = cell.groupBy("table", "code").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    places = (
        cell.join(shared, ["table", "code"])
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("id", "table", "code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    members = places.join(coded, "id").select(
        *(F.col(c).cast("long").alias(c) for c in ("id", "copies", "table", "code", "block", "low", "high")), "vector", "codes"
    )
    found = stored(_compare(members, cosine), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    result = (
        distinct.join(links, "id", "left")
        .join(roots, "id", "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    keyed = given.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))
    return keyed.join(result, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
