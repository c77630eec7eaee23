"""Search for benchmark passages in documents.

All passages go into one Aho-Corasick automaton, which reads each normalised
text once. Matches are ranges of words, and ``word_spans`` maps them back to
places in the original text. A benchmark too large for one automaton is
searched for in parts, whose matches are joined by text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import text_blocks

# Words are runs of digits, letters and all bytes beyond ASCII; A-Z count as a-z.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
# Bytes of benchmark text that one automaton takes: a worker needs some hundred times as much memory.
PART_BYTES = 2_000_000

RESULT = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "spans array<struct<start:int,end:int>>"
)


def passages(items: Iterable[tuple[int | None, bytes | None]], window: int) -> dict[str, list[str]]:
    """Every run of ``window`` words of each item, or a shorter item whole, with the items it is from."""
    found: dict[str, dict[str, None]] = defaultdict(dict)
    for item, text in items:
        words = (text or b"").translate(NORMAL).split()
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found[(b" " + b" ".join(words[at : at + window]) + b" ").decode("latin-1")][str(item)] = None
    return {k: list(v) for k, v in found.items()}


class PassageFinder:
    def __init__(self, found: dict[str, list[str]]):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for passage, items in found.items():
            self.automaton.add_word(passage, (passage.count(" ") - 1, items))
        self.empty = not found
        self.automaton.make_automaton()

    def search(self, text: bytes | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them lie in a passage, and the items found."""
        words = (text or b"").translate(NORMAL).split()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        matches = [] if self.empty or not words else list(self.automaton.iter(line))
        if not matches:
            return len(words), np.zeros(0, bool), set()
        # The match ends at the space behind its last word, which is the space before word k.
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
        stop = np.searchsorted(spaces, [end for end, _ in matches])
        size = np.array([n for _, (n, _) in matches])
        cover = np.bincount(stop - size, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
        return len(words), np.cumsum(cover)[:-1] > 0, {i for _, (_, items) in matches for i in items}


def word_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the original text that the words marked in ``hit`` cover, runs joined."""
    letter = np.frombuffer(b" " + text.translate(NORMAL) + b" ", np.uint8) != 0x20
    starts, stops = np.flatnonzero(letter[1:-1] & ~letter[:-2]), np.flatnonzero(letter[1:-1] & ~letter[2:]) + 1
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    return [
        (int(starts[a]), int(stops[b - 1])) for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))
    ]


def _shared_passages(benchmark: DataFrame, window: int, part_bytes: int) -> list[Broadcast]:
    """The passages of the benchmark in parts of about ``part_bytes``, one if it is empty."""
    context = benchmark.sparkSession.sparkContext
    parts, items, size = [], [], 0
    for item, text in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        text = text.encode() if text else b""
        if items and size + len(text) > part_bytes:
            parts.append(context.broadcast(passages(items, window)))
            items, size = [], 0
        items.append((item, text))
        size += len(text)
    return [*parts, context.broadcast(passages(items, window))]


def _described(ids: pa.Array, texts: list[bytes | None], found: Iterable[tuple[int, np.ndarray, set[str]]]) -> pa.RecordBatch:
    """The result rows of texts with their number of words, words hit and items."""
    rows = []
    for text, (words, hit, items) in zip(texts, found):
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        spans = [{"start": a, "end": b} for a, b in word_spans(text, hit)] if items else []
        rows.append((words, int(hit.sum()), len(items), digest, bool(items), spans))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(span)]
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"]
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names)


def _matches(texts: DataFrame, part: Broadcast) -> DataFrame:
    """Texts (``key``, ``text``) that hold passages of one part: ``key``, ``hit`` (a bit for each word) and ``items``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(part.value)
        for keys, block in text_blocks(batches):
            found = [(key, *finder.search(text)[1:]) for key, text in zip(keys.to_pylist(), block)]
            columns = list(zip(*((k, np.packbits(hit).tobytes(), list(items)) for k, hit, items in found if items))) or [[]] * 3
            kinds = [pa.string(), pa.binary(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "hit", "items"])

    return texts.mapInArrow(run, "key string, hit binary, items array<string>")


def _search_parts(docs: DataFrame, parts: list[Broadcast]) -> DataFrame:
    """Search for all parts one after the other and join what they found."""
    keyed = docs.withColumn("key", F.sha2("text", 256))
    found = reduce(DataFrame.unionByName, [_matches(keyed.select("key", "text"), part) for part in parts])
    # One row for each text and part at most, after copies of a text are taken together.
    joined = found.distinct().groupBy("key").agg(F.collect_list("hit").alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    both = keyed.join(joined, "key", "left").select("doc_id", "text", "hits", "items")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column(1).cast(pa.large_binary()).to_pylist(), []
            for text, hits, items in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = len((text or b"").translate(NORMAL).split())
                bits = [np.unpackbits(np.frombuffer(h, np.uint8), count=words).astype(bool) for h in hits or []]
                rows.append((words, np.logical_or.reduce(bits) if bits else np.zeros(0, bool), set(items or [])))
            if rows:
                yield _described(batch.column(0), texts, rows)

    return both.mapInArrow(run, RESULT)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Which documents hold passages of benchmark items.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage), ``n_items``, ``items_sha256`` (of the ids of the items
    found, sorted as strings and joined by commas), ``contaminated``, and
    ``spans``: the byte ranges of the original text that the passages cover.

    Only ``doc_id`` and ``text``, and ``item_id`` and ``text``, are read. NULL
    and empty texts have no words. Repeated rows are searched one by one; an
    item that occurs twice counts once. An empty benchmark hits nothing.

    The benchmark is sent to every worker, ``part_bytes`` of it at a time. The
    size of the parts does not change the result.
    """
    parts = _shared_passages(benchmark, window, part_bytes)
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if len(parts) > 1:
        return _search_parts(columns, parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(parts[0].value)
        for ids, texts in text_blocks(batches):
            yield _described(ids, texts, map(finder.search, texts))

    return columns.mapInArrow(run, RESULT)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns.

    Rows with a NULL or empty text stay, and so do repeated rows.
    """
    text = docs.columns.index("text")

    def without(docs: DataFrame, part: Broadcast) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(part.value)
            for batch in batches:
                texts = batch.column(text).cast(pa.large_binary())
                yield batch.filter(pa.array([not finder.search(t.as_py())[2] for t in texts], pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    return reduce(without, _shared_passages(benchmark, window, part_bytes), docs)
