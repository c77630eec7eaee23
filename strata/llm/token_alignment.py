"""How two tokenizers cut the same texts, and which of their tokens belong together.

Where tokens of both vocabularies end at the same byte, a text falls into
groups; each token of one side is linked with the tokens of the other side in
its group. A pair of tokens counts once for each document that links it.

Counting every pair over the whole corpus takes three steps. Blocks of
documents write their pairs in order, dealt out by the first token, as
compressed runs. All runs of one part are then merged through a heap, which
meets every pair once, and all pairs of a first token in a row, so that its
best partner is known before the next token starts. The counts go back to the
runs in the order in which they came, and each block adds them up by document.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import shuffle_tasks, text_blocks
from strata.sources.storage import run_folder

SPACE = "▁"
# How byte-level vocabularies split texts before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Room for the ids of one vocabulary in a pair, and for the documents of one block.
IDS, DOCS = 1 << 16, 1 << 30
DOCUMENT = "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string"
# Part -1 holds the documents of a block and, for each of its pairs, the documents that link it and how often.
RUNS = (
    "block long, part int, pairs array<bigint>, sizes array<int>, "
    f"docs array<int>, times array<bigint>, texts array<struct<{DOCUMENT}>>"
)
COUNTS = "block long, part int, counts array<bigint>"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece vocabulary (B) over the same texts."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level) as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m)] for m in model["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("the ids of this vocabulary do not follow its merges")
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in name): i for name, i in model["vocab"].items()}
        # Ids are ranks here, so this faster library merges exactly as the vocabulary's own one.
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        if max(len(self.bytes_a), len(self.bytes_b)) > IDS:
            raise ValueError(f"a vocabulary has more than {IDS} tokens")
        self.length_a, self.length_b = (np.array([len(t) for t in ts]) for ts in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by the three signs that can stand behind it.
        self.names = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in ",|;"]

    def encode(self, texts: list[bytes | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Both token sequences of each text, empty if either does not spell it with a space before it."""
        for text in texts:
            own = (text or b"").decode()
            a, b = self.a.encode_ordinary(" " + own), self.b.encode(own)
            whole = text and all(
                b"".join(map(table.__getitem__, ids)) == b" " + text for table, ids in ((self.bytes_a, a), (self.bytes_b, b))
            )
            yield (a, b) if whole else ([], [])


@lru_cache(1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The worker's own pair, kept from task to task."""
    return TokenizerPair(byte_level, pieces)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``, which may be empty."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.concatenate(([0], np.cumsum(sizes)))])


def firsts(keys: np.ndarray) -> np.ndarray:
    """Where sorted keys change, the first place included."""
    return np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))


def combined(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their ``times`` (1 each if not given)."""
    if times is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = firsts(keys)
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Alignment:
    """The groups and links of a block of texts."""

    def __init__(self, pair: TokenizerPair, texts: list[bytes | None]):
        ids = list(pair.encode(texts))
        self.n_a, self.n_b = (np.array([len(i[side]) for i in ids], np.int64) for side in (0, 1))
        self.a, self.b = (np.fromiter(chain.from_iterable(i[side] for i in ids), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(pair.length_a[self.a]), np.cumsum(pair.length_b[self.b])
        both = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.int8)
        both[ends_a] += 1
        both[ends_b] += 1
        # Whether a token is the last of its group, and the group it is in.
        self.last_a, self.last_b = both[ends_a] == 2, both[ends_b] == 2
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        groups = int(self.last_a.sum())
        self.size_a, self.size_b = (np.bincount(g, minlength=groups) for g in (self.group_a, self.group_b))
        self.n_groups = sums(self.last_a, self.n_a)
        self.n_links = sums(self.size_a * self.size_b, self.n_groups)

    def texts(self, names: list[str]) -> Iterator[str]:
        """Each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        signs = np.empty(len(self.a) + len(self.b), np.int64)
        before_a, before_b = (np.concatenate(([0], np.cumsum(s))) for s in (self.size_a, self.size_b))
        signs[np.arange(len(self.a)) + before_b[self.group_a]] = self.a * 3 + self.last_a
        signs[np.arange(len(self.b)) + before_a[self.group_b + 1]] = self.b * 3 + self.last_b * 2
        at = 0
        for n in (self.n_a + self.n_b).tolist():
            yield "".join(map(names.__getitem__, signs[at : at + n].tolist()))[:-1]
            at += n

    def pairs(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs and documents in order, and how often each is linked.

        Equal tokens of a group are taken together first, so that a long group
        of few tokens stays small. The first token's part leads the pair.
        """
        (key_a, times_a), (key_b, times_b) = (
            combined(g * IDS + ids) for g, ids in ((self.group_a, self.a), (self.group_b, self.b))
        )
        group = key_a // IDS
        partners = np.bincount(key_b // IDS, minlength=len(self.size_b))
        first = np.cumsum(partners) - partners
        n = partners[group]
        left = np.repeat(np.arange(len(key_a)), n)
        right = first[group][left] + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        doc = np.repeat(np.arange(len(self.n_groups)), self.n_groups)[group][left]
        a = key_a % IDS
        a = a % parts * part_width(parts) + a // parts
        keys, times = combined((a[left] * IDS + key_b[right] % IDS) * DOCS + doc, times_a[left] * times_b[right])
        return keys // DOCS, keys % DOCS, times


def part_width(parts: int) -> int:
    return -(-IDS // parts)


def write_runs(docs: DataFrame, byte_level: str, pieces: str, parts: int, block_bytes: int) -> DataFrame:
    """Align blocks of documents, and store their pairs as compressed runs in shared storage."""
    schema = pa.schema([
        ("block", pa.int64()), ("part", pa.int32()), ("pairs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
        ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
        ("texts", pa.list_(pa.struct([
            *[(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
        ]))),
    ])

    def row(*values: object) -> pa.RecordBatch:
        one = [
            pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if isinstance(v, pa.Array) else pa.array([v], f.type)
            for v, f in zip(values, schema)
        ]
        return pa.RecordBatch.from_arrays([o.cast(f.type) for o, f in zip(one, schema)], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        for ids, texts in text_blocks(batches, block_bytes):
            found = Alignment(pair, texts)
            hashes = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in found.texts(pair.names)]
            columns = [ids, *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.n_links, hashes))]
            keys, linked, times = found.pairs(parts)
            first = firsts(keys)
            sizes = np.diff(np.append(first, len(keys))).astype(np.int32)
            yield row(
                block, -1, None, pa.array(sizes), pa.array(linked.astype(np.int32)), pa.array(times),
                pa.StructArray.from_arrays(columns, fields=list(schema.field("texts").type.value_type)),
            )
            keys = keys[first]
            part = keys // IDS // part_width(parts)
            bounds = np.searchsorted(part, np.arange(parts + 1))
            for p in np.unique(part).tolist():
                of = slice(bounds[p], bounds[p + 1])
                yield row(block, p, pa.array(keys[of]), pa.array(sizes[of]), None, None, None)
            block += 1

    folder = run_folder(docs.sparkSession, "token-pairs")
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    columns.mapInArrow(run, RUNS).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(RUNS).parquet(folder)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[list[int]]:
    """Count the documents of each pair over all runs: one number for each pair of each run.

    Counts that no other pair of the same first token exceeds are negative.
    """

    def entries(r: int) -> Iterator[tuple[int, int, int]]:
        pairs, sizes = runs[r]
        for at in range(0, len(pairs), 4096):
            yield from ((p, r, n) for p, n in zip(pairs[at : at + 4096].tolist(), sizes[at : at + 4096].tolist()))

    counts: list[list[int]] = [[] for _ in runs]
    merged = heapq.merge(*map(entries, range(len(runs))))
    for _, same_a in groupby(merged, lambda e: e[0] // IDS):
        found = []
        for _, same in groupby(same_a, itemgetter(0)):
            same = list(same)
            found.append((sum(n for _, _, n in same), [r for _, r, _ in same]))
        best = max(total for total, _ in found)
        for total, holders in found:
            for r in holders:
                counts[r].append(-total if total == best else total)
    return counts


def count_part(heads: pa.Table) -> pa.Table:
    """Merge all runs of one part and send each its counts."""
    lists = [heads.column(c).combine_chunks() for c in ("pairs", "sizes")]
    runs = [tuple(c[i].values.to_numpy() for c in lists) for i in range(heads.num_rows)]
    counts = pa.array(merge_runs(runs), pa.list_(pa.int64()))
    return pa.table({"block": heads.column("block"), "part": heads.column("part"), "counts": counts})


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, block_bytes: int = 4 << 20) -> DataFrame:
    """Tokens, groups and links of every document under two vocabularies.

    ``byte_level`` is the path of a byte-level vocabulary (A), ``pieces`` that of
    a piece model (B), which puts a space before each text; A gets the same
    space. Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links that are as frequent as any of their A
    token), ``count_sum`` (the frequencies of all links) and a hash of the
    groups. A text that is NULL or empty, or that a vocabulary cannot spell,
    has no tokens. Only ``doc_id``, which may be NULL, and ``text`` are read;
    repeated rows are documents of their own.

    A worker holds one block of about ``block_bytes`` of text, or one longer text. Between
    blocks only each distinct pair of a block travels, not its documents, so a
    token that all documents hold makes no large group.
    """
    parts = min(shuffle_tasks(docs.sparkSession), 1024)
    runs = write_runs(docs, byte_level, pieces, parts, block_bytes)
    heads = runs.where("part >= 0").select("block", "part", "pairs", "sizes")
    counts = heads.groupBy("part").applyInArrow(count_part, COUNTS)
    by_block = counts.groupBy("block").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "counts"))), lambda c: c["counts"])).alias("counts")
    )
    blocks = runs.where("part = -1").select("block", "sizes", "docs", "times", "texts").join(by_block, "block", "left")

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes, linked, times, counts = (
                    np.array([], np.int64) if (v := batch.column(c)[i]).values is None else v.values.to_numpy()
                    for c in ("sizes", "docs", "times", "counts")
                )
                texts = batch.column("texts")[i].values
                counts = np.repeat(counts, sizes)
                best, total = (
                    np.bincount(linked, weights, len(texts)).astype(np.int64)
                    for weights in (times * (counts < 0), times * np.abs(counts))
                )
                *numbers, hashes = texts.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*numbers, pa.array(best), pa.array(total), hashes],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    return blocks.mapInArrow(
        add_up,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
