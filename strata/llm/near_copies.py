"""Near copies by SimHash fingerprints and covering bit masks.

Every document gets a 64-bit fingerprint of its word shingles; documents
whose fingerprints differ in at most ``radius`` bits are linked. Candidate
pairs come from a covering family of masks: each bit position carries a
vector of ``radius + 1`` bits, and each non-zero vector ``v`` selects the
positions whose vector has odd overlap with ``v``. Any ``radius`` positions
leave at least one mask that avoids them all, so two fingerprints within the
radius always agree under some mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from strata.llm.common import components, stored, utf8, whole_groups

SEED = 42
BLOCK = 1 << 16
# Distinct fingerprints under one mask that are compared in one place. Larger
# groups are divided by a second family of masks.
GROUP_LIMIT = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; zero for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    while block := b"".join(map(xxh64_digest, islice(shingles, BLOCK), repeat(SEED))):
        ones += np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, a hash of the text, and the fingerprint ``fp`` of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t, shingle) for t in utf8(batch.column(1))]
            columns = [batch.column(0), batch.column(2), pa.array(fps, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fp"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text"))
    return columns.mapInArrow(run, "doc_id long, text_hash long, fp long")


def covering_masks(radius: int, stride: int = 1) -> list[int]:
    """Signed 64-bit masks, one of which avoids any ``radius`` bit positions.

    ``stride`` deals the vectors out to the positions in another order, which
    gives an independent family.
    """
    vectors = (1 << (radius + 1)) - 1
    dealt = [1 + (i * stride + i // vectors * (stride - 1)) % vectors for i in range(64)]
    masks = [sum(((v & a).bit_count() & 1) << i for i, a in enumerate(dealt)) for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _masked(df: DataFrame, masks: list[int], name: str) -> DataFrame:
    keys = F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks))
    return df.select("*", F.posexplode(keys).alias(f"{name}_mask", f"{name}_bits"))


def link_group(fps: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Link each fingerprint of a group to the smallest id it can reach inside the group."""
    left = np.argsort(ids, kind="stable")
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(fps[left] ^ fps[queue.pop()]) <= radius
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                yield from ((int(ids[i]), int(ids[root])) for i in found)


def _links(members: DataFrame, keys: list[str], radius: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            fps = table.column("fp").to_numpy().view(np.uint64)
            ids = table.column("id").to_numpy()
            several = np.flatnonzero(np.diff(bounds) > 1)
            groups = [slice(bounds[g], bounds[g + 1]) for g in several]
            links = [x for g in groups for x in link_group(fps[g], ids[g], radius)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    longs = [F.col(k).cast("long").alias(k) for k in keys]
    dealt = members.select("id", "fp", *longs).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, radius: int, shingle: int) -> DataFrame:
    """The fingerprints of all rows with the ``component_id`` of their group."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")).where("id is not null"), "fingerprint-nodes")
    first = _masked(nodes, covering_masks(radius), "first")
    keys = ["first_mask", "first_bits"]
    large = stored(first.groupBy(*keys).count().where(F.col("count") > GROUP_LIMIT).select(*keys), "large-groups")
    again = _masked(first.join(large, keys, "left_semi"), covering_masks(radius, 3), "second")
    links = _links(first.join(large, keys, "left_anti"), keys, radius).union(
        _links(again, [*keys, "second_mask", "second_bits"], radius)
    )
    roots = components(links).withColumnRenamed("node", "id")
    groups = nodes.join(roots, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fp", "left")


def near_copies(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, for every row of ``docs``.

    Only ``doc_id`` and ``text`` are read, so further columns do not matter.
    Texts that are NULL, empty or blank have fingerprint zero and are linked
    like any other. Repeated rows are copies. A row without ``doc_id`` takes
    part as a copy but never names a group, so a group of such rows alone has a
    NULL ``component_id``. An empty table gives an empty result.
    """
    return _grouped(docs, radius, shingle).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """One row of each group of near copies, with all columns: that with the smallest ``doc_id``.

    Of repeated rows one stays. Rows without ``doc_id`` stay only if no row of
    equal fingerprint has one, and then one of them.
    """
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("row")
    nameless = F.when(F.col("component_id").isNull(), F.col("fp")).alias("nameless")
    kept = _grouped(docs, radius, shingle).groupBy("component_id", nameless).agg(smallest)
    kept = kept.select(F.xxhash64("row.doc_id").alias("id_hash"), F.col("row.text_hash").alias("text_hash"))
    # The whole row lies in one column, so that its own columns may have any names.
    whole = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )
    keys = ["id_hash", "text_hash"]
    return whole.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
