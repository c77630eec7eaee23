"""Packing of tokenized documents into training sequences of fixed length.

Only lengths matter to a packing, and a sequence holds a bounded number of
tokens, so the plan is made from the number of pieces of each length: a table
that never exceeds the sequence length, however many documents there are. The
plan lists fillings (which lengths share a sequence) and how many sequences
use each; Spark then deals the pieces out to the places of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import shuffle_tasks, stored, text_blocks
from strata.llm.merging import MergeTable

# Words whose ids a worker keeps; with about 200 bytes each. Longer words are not kept.
CACHE_WORDS = 1_000_000
LONG_WORD = 100
# Fillings that the search may try before the best plan so far is taken.
SEARCH_STEPS = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Words of Latin letters, digits and punctuation without apostrophes, and their parts.
PLAIN_WORD = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ÿ0-9]|[!-&(-/:;=-@\[-`{-~])+")
SIGNS = b".,;:!?)"
PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")


def byte_letters() -> list[str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of texts, from a cache of the ids of single words.

    For byte-level tokenizers that drop white space, fold case, and split
    letters, digits and punctuation from each other: the words of a text can
    then be encoded one by one. The parts of plain words are merged here, many
    at once; the tokenizer itself encodes all other words. Ids are
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in reversed([*enumerate(merges)])}
        self.table = MergeTable(max(ids.values()) + 1, pairs)
        self.inner = np.array([ids[c] for c in byte_letters()])
        self.last = np.array([ids[c + end] for c in byte_letters()])
        self.cache: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        # Case is folded anyway, but only a special token's own spelling makes it one.
        words = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache, self.parts = {}, {}
        self.learn({w for w in set().union(*words) if w not in self.cache})
        ids = [b"".join(map(self.cache.__getitem__, ws)) for ws in words]
        for w in [w for w in self.long if w in self.cache]:
            del self.cache[w]
        return ids

    def learn(self, words: set[bytes]) -> None:
        self.long = [w for w in words if len(w) > LONG_WORD]
        parts: dict[bytes, list[bytes]] = {}
        for w in words:
            # Most words are letters with at most one sign behind them.
            if w.isalpha():
                parts[w] = [w.lower()]
                continue
            if w[:-1].isalpha() and w[-1] in SIGNS:
                parts[w] = [w[:-1].lower(), w[-1:]]
                continue
            text = w.decode("utf-8", "replace")
            if PLAIN_WORD.fullmatch(text):
                parts[w] = [p.encode() for p in PARTS.findall(text.lower())]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                self.cache[w] = np.array(ids, "<u4").tobytes()
        new = {p for ps in parts.values() for p in ps if p not in self.parts}
        self.parts.update(self.merged(list(new)))
        self.cache.update((w, b"".join([self.parts[p] for p in ps])) for w, ps in parts.items())
        for p in new:
            if len(p) > LONG_WORD:
                del self.parts[p]

    def merged(self, parts: list[bytes]) -> dict[bytes, bytes]:
        if not parts:
            return {}
        flat = np.frombuffer(b"".join(parts), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols, last = self.inner[flat], np.cumsum(lengths) - 1
        symbols[last] = self.last[flat[last]]
        ids, counts = self.table.merge(symbols, lengths)
        ids, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return dict(zip(parts, (ids[a:b] for a, b in zip([0, *ends], ends))))


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, limit: int, end_id: int) -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into pieces of at most ``limit``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for docs, texts in text_blocks(batches):
            rows = []
            for doc, ids in zip(docs.to_pylist(), encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * limit)):
                    piece = ids[at : at + 4 * limit]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over lengths: fillings with their number of sequences."""
    left, open_bins = dict(counts), Counter()
    bins: dict[tuple[int, tuple[int, ...]], int] = open_bins
    for size in sorted(left, reverse=True):
        todo = left[size]
        while todo:
            room = min((r for r, _ in bins if r >= size), default=None)
            if room is None:
                each = min(capacity // size, todo)
                bins[(capacity - each * size, (size,) * each)] += todo // each
                todo %= each
                continue
            key = next(k for k in bins if k[0] == room)
            each = min(room // size, todo)
            used = min(bins[key], todo // each)
            bins[key] -= used
            if not bins[key]:
                del bins[key]
            bins[(room - each * size, key[1] + (size,) * each)] += used
            todo -= used * each
    return [(sizes, n) for (_, sizes), n in bins.items()]


def fillings(sizes: list[int], left: dict[int, int], room: int, most: int = 4, width: int = 24) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` beside the largest piece, least waste first.

    A filling is dominated if one of its gaps could take a further piece or if
    a larger piece could stand in for one of its own. At most ``most`` levels
    are searched exactly; what is left is filled with the largest that fits.
    """
    found: dict[tuple[int, ...], int] = {}

    def next_fit(room: int, at: int) -> int:
        return bisect_left(sizes, -room, at, key=neg)

    def grow(room: int, taken: tuple[int, ...], at: int) -> None:
        at, tried = next_fit(room, at), 0
        # A filling can hold a thousand short pieces and more, so the rest is no recursion.
        while len(taken) >= most and at < len(sizes):
            size = sizes[at]
            n = min(room // size, left[size] - taken.count(size))
            taken, room = taken + (size,) * n, room - size * n
            at = next_fit(room, at + 1)
        for i in range(at, len(sizes)):
            size = sizes[i]
            if left[size] - taken.count(size) <= 0:
                continue
            tried += 1
            if tried > width:
                return
            grow(room - size, (*taken, size), i)
            if 0 in found.values():
                return
        if not tried and not any(size <= room and left[size] > taken.count(size) for size in sizes):
            found[taken] = room

    grow(room, (), 0)
    return sorted(found, key=lambda t: (found[t], len(t)))


def complete_bins(
    counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS
) -> list[tuple[tuple[int, ...], int]]:
    """Bin completion: fill sequences around the largest piece left.

    Starts from the best-fit plan. A branch ends when the room it has wasted
    shows that it cannot need fewer sequences than the best plan so far; the
    search ends at the lower bound or after ``steps`` fillings.
    """
    total = sum(s * n for s, n in counts.items())
    bound = max(-(-total // capacity), sum(n for s, n in counts.items() if 2 * s > capacity))
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    # Each level: what is left, the plan so far, its waste, and fillings still to try.
    stack = [(dict(counts), [], 0, None)]
    while stack and fewest > bound and steps > 0:
        left, plan, waste, options = stack.pop()
        if not left:
            if (n := sum(n for _, n in plan)) < fewest:
                best, fewest = plan, n
            continue
        if waste > (fewest - 1) * capacity - total:
            continue
        sizes = sorted(left, reverse=True)
        if options is None:
            first = dict(left)
            first[sizes[0]] -= 1
            options = fillings(sizes, first, capacity - sizes[0])
        steps -= 1
        filling, *others = options
        if others:
            stack.append((left, plan, waste, others[:3]))
        used = Counter((sizes[0], *filling))
        times = min(left[s] // n for s, n in used.items())
        rest = {s: n - used[s] * times for s, n in left.items() if n > used[s] * times}
        gap = capacity - sum(s * n for s, n in used.items())
        stack.append((rest, [*plan, ((sizes[0], *filling), times)], waste + gap * times, None))
    return best


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Runs of places, sorted: length, rank of the first piece, first sequence, offset."""
    rank: Counter[int] = Counter()
    runs, sequence = [], 0
    for sizes, times in plan:
        offset = 0
        for size in sizes:
            runs.append((size, rank[size], sequence, offset))
            rank[size] += times
            offset += size
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in groups dealt out by hash."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_tasks(pieces.sparkSession)))
    dealt = pieces.withColumn("part", group)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return dealt.withColumn("own", own).join(before, ["length", "part"]).withColumn("rank", F.expr("before + own - 1"))


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``limit`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` there.
    Pieces in a sequence follow each other without gaps. Only documents longer
    than ``limit`` are cut.

    Only ``doc_id`` and ``text`` are read. A NULL, empty or blank text is the
    single id ``end_id``. Repeated rows are packed as often as they occur, and
    rows without ``doc_id`` are packed too. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, limit, end_id), "token-pieces")
    # At most one row for each length up to the limit.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = places(complete_bins(counts, limit))
    shared = spark.sparkContext.broadcast((runs[:, 0] << 44 | runs[:, 1], runs))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        keys, runs = shared.value
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1], "offset": run[:, 3]})

    return (
        _ranked(pieces)
        .withColumn("place", place("length", "rank"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
