"""Interpolated modified Kneser-Ney bigram model over a corpus.

Spark counts words and word pairs. The counts are kept as sorted arrays of
64-bit keys with parallel arrays of values, in shards whose number grows with
the corpus, in the shared folder of the session. Workers map the arrays into
memory to score texts, so that no worker holds or copies the model.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import stored, text_blocks
from strata.sources.storage import run_folder

END = np.uint64(xxh64_intdigest(b" end"))
# Makes close keys far: the upper bits then deal them out evenly to shards.
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SHARD_TOKENS = 1 << 21
RANGE = 1 << 18
BLOCK = 8 << 20
LOW = np.uint64((1 << 32) - 1)


def shared_path(folder: str) -> str:
    """The folder as a path that workers can open."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model needs a shared folder that is mounted on all workers, not {folder}")
    return url.path


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array in one step, so that a task that runs twice does no harm."""
    os.makedirs(folder, exist_ok=True)
    own = f"{folder}/{name}-{uuid.uuid4().hex}.part"
    with open(own, "wb") as out:
        np.save(out, values)
    os.replace(own, f"{folder}/{name}.npy")


def load(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by the end token, and the number of tokens of each."""
    words = [t.lower().split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    out = np.empty(sizes.sum(), np.uint64)
    ends = np.cumsum(sizes) - 1
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = np.fromiter((xxh64_intdigest(w) for ws in words for w in ws), np.uint64, len(out) - len(words))
    out[ends] = END
    return out, sizes


class SortedArrays:
    """Sorted keys in shards by their upper bits, with values beside them."""

    def __init__(self, folder: str, name: str, shards: int):
        self.keys = [load(folder, f"{name}-keys-{s}") for s in range(shards)]
        self.values = [load(folder, f"{name}-values-{s}") for s in range(shards)]
        self.first = np.concatenate(([0], np.cumsum([len(k) for k in self.keys])))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the whole order (-1 if absent) and value (0 if absent) of each key."""
        distinct, back = np.unique(keys, return_inverse=True)
        place, value = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64)
        cuts = np.searchsorted(shard_of(distinct, len(self.keys)), np.arange(len(self.keys) + 1))
        for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b or not len(self.keys[s]):
                continue
            at = np.minimum(np.searchsorted(self.keys[s], distinct[a:b]), len(self.keys[s]) - 1)
            known = self.keys[s][at] == distinct[a:b]
            place[a:b][known] = at[known] + self.first[s]
            value[a:b][known] = self.values[s][at[known]]
        return place[back], value[back]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _packets(keys: np.ndarray, shards: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Distinct keys with their counts, in one packet per shard."""
    distinct, counts = np.unique(keys, return_counts=True)
    cuts = np.searchsorted(shard_of(distinct, shards), np.arange(shards + 1))
    for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield s, distinct[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()


PACKET = "shard int, keys binary, counts binary"


def _summed(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4")
    distinct, back = np.unique(keys, return_inverse=True)
    return table.column("shard")[0].as_py(), distinct, np.bincount(back, counts, len(distinct)).astype(np.int64)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _packet_batch(packets: Iterable[tuple]) -> pa.RecordBatch:
    return _batch(list(packets), ["shard", "keys", "counts"], [pa.int32(), pa.binary(), pa.binary()])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float, float]:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    y = n1 / max(1, n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / max(1, n1), 2 - 3 * y * n3 / max(1, n2), 3 - 4 * y * n4 / max(1, n3))
    return (0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1)))


class Scorer:
    """The model as a worker sees it."""

    def __init__(self, folder: str, shards: int, sizes: tuple[int, int, int], pair_d: tuple, word_d: tuple, pairs: int, spare: float):
        self.words, self.pairs = SortedArrays(folder, "words", shards), SortedArrays(folder, "pairs", shards)
        self.total, self.distinct, self.texts = sizes
        self.follow = [load(folder, f"follow-{r}") for r in range(self.distinct // RANGE + 1)]
        self.pair_d, self.word_d, self.kinds, self.spare = np.array(pair_d), np.array(word_d), pairs, spare

    def stats(self, ids: np.ndarray) -> np.ndarray:
        """For each word id: kinds of pairs it ends, and kinds it begins that were seen once, twice, more often."""
        out = np.zeros((len(ids), 4), np.int64)
        block = ids // RANGE
        for r in np.unique(block[ids >= 0]):
            own = block == r
            out[own] = self.follow[r][ids[own] % RANGE]
        return out

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and model score of each text."""
        hashes, sizes = tokens(texts)
        starts = np.cumsum(sizes) - sizes
        ids, counts = self.words.find(hashes * MIX)
        before, seen = np.roll(ids, 1), np.roll(counts, 1)
        before[starts], seen[starts] = self.distinct, self.texts
        both = (ids >= 0) & (before >= 0)
        pair = np.zeros(len(ids), np.int64)
        pair[both] = self.pairs.find((before[both].astype(np.uint64) << np.uint64(32) | ids[both].astype(np.uint64)) * MIX)[1]
        ended, begun = self.stats(ids)[:, 0], self.stats(before)[:, 1:]
        lower = (ended - self.word_d[np.minimum(ended, 3)]) / max(1, self.kinds) + self.spare / (self.distinct + 1)
        own = (pair - self.pair_d[np.minimum(pair, 3)]) / np.maximum(seen, 1)
        back = np.where(seen > 0, begun @ self.pair_d[1:] / np.maximum(seen, 1), 1.0)
        logs = np.log10(own + back * lower)
        base = np.log10((counts + 1) / (self.total + self.distinct + 1))
        add = np.add.reduceat
        return sizes, add((counts > 0).astype(np.int64), starts), add(base, starts), add(logs, starts)


@lru_cache(1)
def scorer(*settings) -> Scorer:
    """The worker's own view of a model, kept from task to task."""
    return Scorer(*settings)


def fit_language_model(docs: DataFrame) -> tuple:
    """Count the texts of ``docs`` and store the model; returns the settings of its ``Scorer``."""
    spark = docs.sparkSession
    folder = shared_path(run_folder(spark, "language-model"))
    columns = docs.select(F.lit(0).alias("id"), F.col("text").cast("string"))
    # An upper bound of the tokens, from the bytes, sets the number of shards.
    size = columns.agg(F.sum(F.octet_length("text") / 4 + 1)).first()[0] or 0
    shards = int(size) // SHARD_TOKENS + 1

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, BLOCK):
            yield _packet_batch(_packets(tokens(texts)[0] * MIX, shards))

    def keep_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _summed(table)
        save(folder, f"words-keys-{shard}", keys)
        save(folder, f"words-values-{shard}", counts)
        ends = int(counts[keys == (np.array([END]) * MIX)].sum())
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [int(counts.sum())], "kinds": [len(keys)], "ends": [ends]})

    words = columns.mapInArrow(count_words, PACKET).groupBy("shard")
    kept = stored(words.applyInArrow(keep_words, "shard int, n long, kinds long, ends long"), "words")
    present = {r["shard"] for r in kept.select("shard").collect()}
    total, distinct, texts = (int(x or 0) for x in kept.agg(F.sum("n"), F.sum("kinds"), F.sum("ends")).first())
    _fill(folder, "words", set(range(shards)) - present)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SortedArrays(folder, "words", shards)
        for _, block in text_blocks(batches, BLOCK):
            hashes, sizes = tokens(block)
            ids = known.find(hashes * MIX)[0].astype(np.uint64)
            before = np.roll(ids, 1)
            before[np.cumsum(sizes) - sizes] = distinct
            yield _packet_batch(_packets((before << np.uint64(32) | ids) * MIX, shards))

    def keep_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = _summed(table)
        save(folder, f"pairs-keys-{shard}", keys)
        save(folder, f"pairs-values-{shard}", counts.astype(np.uint32))
        plain = keys * UNMIX
        first, second = (plain >> np.uint64(32)).astype(np.int64), (plain & LOW).astype(np.int64)
        # Column 0 counts pairs by their second word, columns 1 to 3 by their first word and frequency.
        slots = np.concatenate((second * 4, first * 4 + np.minimum(counts, 3)))
        slots, times = np.unique(slots, return_counts=True)
        cuts = np.searchsorted(slots, np.arange(distinct // RANGE + 2) * 4 * RANGE)
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [len(counts)]
        rows = [
            (r, (slots[a:b] - r * 4 * RANGE).astype("<u4").tobytes(), times[a:b].astype("<u4").tobytes(), seen if not r else [0] * 5)
            for r, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.Table.from_batches([_batch([(shard, *r) for r in rows], ["part", "shard", "keys", "counts", "seen"], [pa.int32(), *kinds])])

    pairs = columns.mapInArrow(count_pairs, PACKET).groupBy("shard")
    links = stored(pairs.applyInArrow(keep_pairs, f"part int, {PACKET}, seen array<long>"), "pair-kinds")
    present = {r["part"] for r in links.select("part").distinct().collect()}
    _fill(folder, "pairs", set(range(shards)) - present)
    seen = [int(x or 0) for x in links.agg(*(F.sum(F.col("seen")[k]) for k in range(5))).first()]

    def keep_stats(table: pa.Table) -> pa.Table:
        slots = np.frombuffer(b"".join(table.column("keys").to_pylist()), "<u4")
        times = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4")
        shard, stats = table.column("shard")[0].as_py(), np.bincount(slots, times, 4 * RANGE).astype(np.uint32).reshape(-1, 4)
        save(folder, f"follow-{shard}", stats)
        ended = stats[:, 0]
        return pa.table({f"n{k}": [int((ended == k).sum() if k < 5 else (ended > 2).sum())] for k in range(1, 6)})

    stats = links.select("shard", "keys", "counts").groupBy("shard")
    kinds = stored(stats.applyInArrow(keep_stats, ", ".join(f"n{k} long" for k in range(1, 6))), "pair-ends")
    n = [int(x or 0) for x in kinds.agg(*(F.sum(f"n{k}") for k in range(1, 6))).first()]
    if not total:
        save(folder, "follow-0", np.zeros((RANGE, 4), np.uint32))
    word_d = _discounts(*n[:4])
    spare = (word_d[1] * n[0] + word_d[2] * n[1] + word_d[3] * n[4]) / seen[4] if seen[4] else 1.0
    return folder, shards, (total, distinct, texts), _discounts(*seen[:4]), word_d, seen[4], spare


def _fill(folder: str, name: str, missing: set[int]) -> None:
    """Empty arrays for shards that no key fell into."""
    for s in missing:
        save(folder, f"{name}-keys-{s}", np.zeros(0, np.uint64))
        save(folder, f"{name}-values-{s}", np.zeros(0, np.int64))


def score_texts(docs: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 7 = 2") -> DataFrame:
    """Fit the model on the documents that are not held out, and score all documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (an
    add-one unigram model) and ``score``, both the log10 probability of the text.

    Only ``doc_id`` and ``text`` are read. A NULL, empty or blank text is the
    end token alone. Repeated rows are counted and scored one by one; rows
    without ``doc_id`` are trained on. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    settings = fit_language_model(rows.where("not held_out"))
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = scorer(*settings)
        for ids, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, model.score(texts))], names)

    scored = rows.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id",
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(settings[2][0]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
