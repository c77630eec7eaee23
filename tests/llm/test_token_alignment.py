"""Alignment of two tokenizers against a plain count of all links."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.token_alignment import align_tokens, merge_runs

# Made up for the tests: odd characters, special strings, texts that a piece model cannot spell, long loops.
TEXTS = [
    None, "", " ", "word", "Two words.  And  three\n\n more!", "<|endoftext|> and <s> are plain", "a▁b", "\x00\t\r\n é 漢字🙂",
    "ab" * 3000, "hahahaha " * 400, " leading and trailing ", "nbsp\xa0 here", "The river runs past the old mill. " * 30,
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, byte_level, pieces):
    """Every link of every text, one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    level = {c: i for i, c in enumerate(byte_alphabet())}
    holders, documents = defaultdict(set), []
    for n, text in enumerate(texts):
        groups = []
        if text:
            full = (" " + text).encode()
            sides = []
            for tokens in (
                [(i, bytes(level[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [(i, piece_bytes(b.id_to_piece(i))) for i in b.encode(text)],
            ):
                ends = np.cumsum([len(t) for _, t in tokens]).tolist()
                sides.append((tokens, ends, b"".join(t for _, t in tokens) == full))
            if all(s[2] for s in sides):
                start = 0
                for cut in sorted(set(sides[0][1]) & set(sides[1][1])):
                    groups.append([[t[0] for t, e in zip(s[0], s[1]) if start < e <= cut] for s in sides])
                    start = cut
        links = Counter((x, y) for ga, gb in groups for x in ga for y in gb)
        for link in links:
            holders[link].add(n)
        documents.append((groups, links))
    count = {k: len(v) for k, v in holders.items()}
    best = defaultdict(int)
    for (x, _), c in count.items():
        best[x] = max(best[x], c)
    for groups, links in documents:
        text = ";".join("|".join(",".join(map(str, g)) for g in pair) for pair in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(links.values()),
            sum(n for k, n in links.items() if count[k] == best[k[0]]), sum(n * count[k] for k, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def byte_alphabet():
    """The characters of a byte-level vocabulary in order of their bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def piece_bytes(piece):
    if piece.startswith("<0x") and len(piece) == 6:
        return bytes.fromhex(piece[3:5])
    return piece.replace("▁", " ").encode()


@pytest.mark.parametrize("block", [4 << 20, 2000])
def test_alignment_equals_a_plain_count(spark, documents, vocabularies, block):
    texts = [*TEXTS, *TEXTS[3:6], *(f"The mill {i} runs past river {i % 7}." for i in range(40))]
    docs = documents([(i, t) for i, t in enumerate(texts)]).withColumnRenamed("lang", "block").repartition(3)
    got = sorted(tuple(r) for r in align_tokens(docs, *vocabularies, block).collect())
    assert got == [(i, *row) for i, row in enumerate(plain(texts, *vocabularies))]


def test_empty_table_and_missing_ids(spark, documents, vocabularies):
    assert align_tokens(documents([(1, "x")]).limit(0), *vocabularies).collect() == []
    got = align_tokens(documents([(None, "same"), (None, "same"), (3, None)]), *vocabularies).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in got) == [(0, True), (0, True), (3, False)]


def test_merged_runs_know_the_best_partner():
    pair = lambda a, b: a << 16 | b
    runs = [([pair(1, 1), pair(1, 2), pair(2, 5)], [3, 1, 1]), ([pair(1, 2), pair(2, 5), pair(2, 6)], [2, 1, 2])]
    got = merge_runs([(np.array(p), np.array(n)) for p, n in runs])
    assert got == [[-3, -3, -2], [-3, -2, -2]]
