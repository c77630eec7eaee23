"""Removal of long passages that occur more than once in a corpus.

Every window of ``length`` bytes is assigned to its anchor, the smallest hash
of the short strings inside it. Equal windows have equal anchors, so they meet
when stretches of text are grouped by anchor, and stretches with an anchor of
their own cannot repeat. Different stretches with one anchor are compared
through a suffix array: intervals of the Burrows-Wheeler transform are extended
backwards, breadth first, which finds common prefixes in order of their length;
the search stops at ``length``, and neighbours not yet told apart are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import stored, text_blocks, whole_groups

GRAM = 64
# Different stretches of one anchor that are compared in one place.
GROUP_LIMIT = 1000
BLOCK_BYTES = 1 << 20

BYTE_HASH = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on; ``size`` is a power of two."""
    hashes, power, have = BYTE_HASH[data], np.array([BASE]), 1
    while have < size:
        hashes, power, have = hashes[:-have] * power + hashes[have:], power * power, 2 * have
    hashes ^= hashes >> np.uint64(29)
    hashes *= BASE
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash inside each window."""
    least, have, want = gram_hashes(data, GRAM), 1, length - GRAM + 1
    while 2 * have <= want:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    return np.minimum(least[: len(least) - want + have], least[want - have :])


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Returns text, first window, number of windows, anchor, hash of the bytes,
    and whether the run may hold a window twice.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts, joined = np.cumsum(sizes) - sizes, b"".join(texts)
    if len(joined) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor = anchors(np.frombuffer(joined, np.uint8), length)
    edge = np.zeros(len(anchor) + 1, np.int64)
    whole = sizes >= length
    np.add.at(edge, starts[whole], 1)
    np.add.at(edge, (starts + sizes - length + 1)[whole], -1)
    inside = np.cumsum(edge)[:-1] > 0
    differs = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]))
    first = np.flatnonzero(inside & differs)
    last = np.flatnonzero(inside & np.concatenate((differs[1:] | ~inside[1:], [True])))
    windows = last - first + 1
    parts = [joined[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
    # Bytes that all windows of a run share recur in it if one of its windows does.
    loops = [n > length - GRAM + 1 or p.count(p[n - 1 : n + 15]) > 1 for n, p in zip(windows.tolist(), parts)]
    keys = np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts)).view(np.int64)
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], windows, anchor[first].view(np.int64), keys, np.array(loops, np.int64)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the sorted length; the last symbol is the only 0."""
    n = len(symbols)
    rank = np.zeros(n, np.int64)
    for k in range(6):
        rank = rank * 300 + np.concatenate((symbols[k:], np.zeros(min(k, n), np.int64)))[:n]
    rank, have = np.unique(rank, return_inverse=True)[1], 6
    while rank.max() < n - 1:
        rank = rank * (n + 1) + np.concatenate((rank[have:] + 1, np.zeros(min(have, n), np.int64)))[:n]
        rank, have = np.unique(rank, return_inverse=True)[1], 2 * have
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Which places start a string of ``length`` symbols that starts elsewhere too."""
    n = len(symbols)
    order = suffix_array(symbols)
    transform = symbols[order - 1]
    step = np.empty(n, np.int64)
    step[np.argsort(transform, kind="stable")] = np.arange(n)
    first = symbols[order]
    # told[i]: rows i - 1 and i have a common prefix shorter than the length reached.
    told = np.zeros(n + 1, bool)
    told[0] = True
    low, high = np.array([0]), np.array([n])
    owner = np.empty(n, np.int64)
    for _ in range(length):
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        to = step[rows]
        owner[to] = np.repeat(np.arange(len(low)), sizes)
        to.sort()
        cut = (np.diff(to) != 1) | (owner[to[1:]] != owner[to[:-1]]) | (first[to[1:]] != first[to[:-1]])
        low = to[np.concatenate(([True], cut))]
        high = to[np.concatenate((cut, [True]))] + 1
        new = ~told[high]
        low, high = low[new], high[new]
        told[high] = True
        if not len(low):
            break
    same = ~told[1:n]
    out = np.zeros(n, bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def compare_stretches(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each stretch, which of its windows occur elsewhere in the corpus."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
    ends = np.cumsum(sizes)
    symbols[ends - 1] = 1
    found = repeated_starts(np.append(symbols, 0), length)
    return [
        np.ones(size - length, bool) if n > 1 else found[end - size : end - length]
        for size, end, n in zip(sizes, ends, counts)
    ]


def runs_of(marks: np.ndarray) -> list[tuple[int, int]]:
    edge = np.diff(np.concatenate(([0], marks.astype(np.int8), [0])))
    return list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))


FOUND = "anchor long, part long, first int, stop int"


def _found_batch(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    flat = [(anchor, part, a, b) for anchor, part, marks in rows for a, b in runs_of(marks)]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    columns = list(zip(*flat)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "part", "first", "stop"])


def _compare(parts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of stretches whose anchors have few different stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["anchor"]):
            sizes = np.cumsum([0, *(len(t) for t in table.column("bytes").to_pylist())])
            start = 0
            while start < len(bounds) - 1:
                reach = sizes[bounds[start]] + BLOCK_BYTES
                stop = max(start + 1, int(np.searchsorted(sizes[bounds], reach, side="right")) - 1)
                block = table.slice(bounds[start], bounds[stop] - bounds[start]).to_pydict()
                marks = compare_stretches(block["bytes"], block["n"], length)
                yield _found_batch(list(zip(block["anchor"], block["part"], marks)))
                start = stop

    dealt = parts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.select("anchor", "part", "n", "bytes").mapInArrow(run, FOUND)


def _count_windows(parts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with many different stretches: their windows are counted one by one."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, part, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                keys = [xxh64_intdigest(data[i : i + length]) for i in range(len(data) - length + 1)]
                k = len(keys)
                columns = [pa.array(np.full(k, v)) for v in (anchor, part, n)]
                columns += [pa.array(np.arange(k, dtype=np.int32)), pa.array(np.array(keys, np.uint64).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "part", "n", "first", "window"])

    windows = parts.select("anchor", "part", "n", "bytes").mapInArrow(
        cut, "anchor long, part long, n long, first int, window long"
    )
    repeated = windows.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1")
    places = windows.join(repeated, "window").groupBy("anchor", "part").agg(F.collect_set("first").alias("places"))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, parts, found = (c.to_pylist() for c in batch.columns)
            yield _found_batch([(a, p, np.bincount(places) > 0) for a, p, places in zip(anchors, parts, found)])

    return places.mapInArrow(join, FOUND)


def drop_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts anywhere else as well.

    Texts are taken as UTF-8 bytes and strings never cross documents; overlaps
    count, and all strings are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes.

    Only ``doc_id`` and ``text`` are read. NULL and empty texts have no bytes;
    shorter texts than ``length`` stay whole. Repeated rows are copies of each
    other and lose all bytes if they are long enough. ``doc_id`` may be NULL.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Equal texts lose the same bytes, so spans belong to a text and not to a row.
    texts = texts.withColumn("key", F.xxhash64("text")).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)))
    names = ["key", "size", "at", "windows", "anchor", "part", "loops"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, block in text_blocks(batches):
            text, *found = stretches(block, length)
            sizes = np.fromiter(map(len, block), np.int64, len(block))
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(text)), *map(pa.array, [sizes[text], *found])], names)

    long_texts = texts.where(F.col("size") >= length)
    runs = stored(
        long_texts.select("key", "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names)), "stretches"
    )
    shared = runs.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("part").alias("low"), F.max("part").alias("high"), F.max("loops").alias("loops")
    )
    shared = shared.where("times > 1 or loops > 0").select(
        "anchor", ((F.col("times") > 1) & (F.col("low") == F.col("high"))).alias("equal")
    )
    hits = stored(runs.join(shared, "anchor"), "shared-stretches")

    example = F.min(F.struct("key", "size", "at", "windows")).alias("place")
    kinds = hits.where("not equal").groupBy("anchor", "part").agg(F.count("*").alias("n"), example)
    wanted = kinds.groupBy("place.key", "place.size").agg(
        F.collect_list(F.struct("anchor", "part", "n", "place.at", "place.windows")).alias("wanted")
    )
    once = long_texts.join(wanted, ["key", "size"]).select("wanted", F.col("text").cast("binary").alias("data"))
    parts = once.select("data", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.part", "w.n", F.expr(f"substring(data, int(w.at + 1), int(w.windows + {length - 1}))").alias("bytes")
    )
    parts = stored(parts.dropDuplicates(["anchor", "part"]), "stretch-bytes")
    many = stored(parts.groupBy("anchor").count().where(F.col("count") > GROUP_LIMIT).select("anchor"), "large-anchors")
    found = _compare(parts.join(many, "anchor", "left_anti"), length).unionByName(
        _count_windows(parts.join(many, "anchor", "left_semi"), length)
    )
    spans = (
        hits.where("equal")
        .select("key", "size", "at", F.lit(0).alias("first"), F.col("windows").alias("stop"))
        .unionByName(hits.where("not equal").join(stored(found, "repeated-windows"), ["anchor", "part"]).select("key", "size", "at", "first", "stop"))
        .select("key", "size", F.struct((F.col("at") + F.col("first")).alias("a"), (F.col("at") + F.col("stop") + length - 1).alias("b")).alias("span"))
        .distinct()
        .groupBy("key", "size")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data", "spans"))):
                data, kept, end, removed = text or b"", [], 0, 0
                for a, b in ((s["a"], s["b"]) for s in spans or ()):
                    if a > end or not removed:
                        kept.append(data[end:a])
                        removed, end = removed + 1, a
                    end = max(end, b)
                left = b"".join([*kept, data[end:]])
                rows.append((doc, len(data), len(data) - len(left), removed, hashlib.sha256(left).hexdigest(), left))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    ready = texts.join(spans, ["key", "size"], "left").select("doc_id", F.col("text").cast("binary").alias("data"), "spans")
    return ready.mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
