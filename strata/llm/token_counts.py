"""Token counts of texts under a piece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import text_blocks
from strata.llm.merging import MergeTable

SPACE = "▁"
# Pre-tokens whose counts a worker keeps, at about 150 bytes each.
CACHE_WORDS = 1_000_000
LONG_WORD = 100


class PieceCounter:
    """Counts tokens as a piece model with byte fallback gives them.

    A text starts with a space mark, spaces are marks, and merges may form any
    piece of the vocabulary, best score first and leftmost among equals.
    Characters that are no piece count as their bytes. No piece holds a mark
    behind another character, so texts are cut before each run of spaces (and
    at line ends, if no piece joins them to anything) and each distinct part
    is merged once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        pieces = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not any(kind(i) for kind in special)
        }
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of this vocabulary spans two words")
        if any(c not in pieces for p in pieces for c in p):
            raise ValueError("a piece of this vocabulary holds a character that is no piece")
        rank = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        symbols = {s: i for i, s in enumerate(pieces)}
        pairs = {
            (symbols[p[:k]], symbols[p[k:]]): (rank[score], symbols[p])
            for p, score in pieces.items()
            for k in range(1, len(p))
            if p[:k] in symbols and p[k:] in symbols
        }
        self.table = MergeTable(len(symbols) + 1, pairs)
        self.unknown = len(symbols)
        self.symbol = np.full(0x110000, self.unknown)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        joined = any("\n" in p and len(p) > 1 for p in pieces)
        self.parts = re.compile(rb" +[^ ]*" if joined else rb" +[^ \n]*|\n[^ \n]*")
        self.cache: dict[bytes, int] = {}

    def count(self, texts: list[bytes | None]) -> list[int]:
        parts = [self.parts.findall(b" " + t) if t else [] for t in texts]
        if len(self.cache) > CACHE_WORDS:
            self.cache = {}
        new = [p for p in set().union(*parts) if p not in self.cache]
        self.cache.update(zip(new, self.tokens(new)))
        counts = [sum(map(self.cache.__getitem__, ps)) for ps in parts]
        for p in new:
            if len(p) > LONG_WORD:
                del self.cache[p]
        return counts

    def tokens(self, parts: list[bytes]) -> list[int]:
        if not parts:
            return []
        texts = [p.decode("utf-8", "replace") for p in parts]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = self.symbol[points]
        # An unknown character merges with nothing and counts as its bytes.
        more = (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        more[symbols != self.unknown] = 0
        _, counts = self.table.merge(symbols, lengths)
        return (counts + np.add.reduceat(more, np.cumsum(lengths) - lengths)).tolist()


@lru_cache(1)
def counter(path: str) -> PieceCounter:
    """The worker's own counter, kept from task to task."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``model`` is the path of a sentencepiece BPE model. Only ``doc_id`` and
    ``text`` are read; a NULL or empty text has no bytes and no tokens.
    Repeated rows are counted one by one, and ``doc_id`` may be NULL.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model).count
        for ids, texts in text_blocks(batches):
            tokens = pa.array(count(texts), pa.int64())
            sizes = pa.array([len(t or b"") for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = columns.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
