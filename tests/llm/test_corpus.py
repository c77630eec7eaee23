"""Corpus operators against plain versions, on small made-up texts."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from strata.llm.decontamination import drop_contaminated, find_benchmark_passages, word_spans
from strata.llm.fixity import archive_records, audit_replicas
from strata.llm.language_model import score_texts
from strata.llm.line_filter import drop_site_boilerplate
from strata.llm.near_copies import covering_masks, fingerprint, first_of_each_group, link_group, near_copies
from strata.llm.packing import complete_bins, fillings, pack_documents
from strata.llm.quality import ACCEPT, REJECT, classify_quality, estimate_accuracies, keep_good_documents
from strata.llm.repeated_passages import drop_repeated_passages, repeated_starts
from strata.llm.token_counts import count_tokens
from strata.llm.vector_copies import vector_copies

WORDS = "oak river stone lamp paper cloud train apple window garden silver mountain".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Made up for the tests: NULL, empty, blank and very long texts, repeats, loops and foreign scripts.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(1, 300)), (5, prose(1, 300)), (None, prose(2, 80)),
    (7, "ab " * 400), (8, "x" * 3000), (9, "漢字かな🙂 é  Éa, b." * 20), (10, prose(3, 20_000)), (11, prose(1, 299) + " end"),
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return folder


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_masks_cover_every_triple():
    rng = np.random.default_rng(0)
    for stride in (1, 3):
        masks = covering_masks(3, stride)
        for _ in range(3000):
            bits = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(not m & bits for m in masks)


def test_links_follow_chains_inside_a_group():
    fps = np.array([0, 0b111, 0b111111, 1 << 40 | 0xFFFF00], np.uint64)
    assert sorted(link_group(fps, np.array([5, 9, 7, 1]), 3)) == [(7, 5), (9, 5)]


def test_near_copies_match_all_pairs(spark, documents, monkeypatch):
    near = [(100 + i, prose(1, 300) + f" tail{i}") for i in range(30)]
    docs = documents([*ODD, *near]).withColumnRenamed("lang", "component_id")
    for limit in (4096, 3):
        monkeypatch.setattr("strata.llm.near_copies.GROUP_LIMIT", limit)
        got = rows(near_copies(docs))
        prints = [(d, fingerprint(t.encode() if t else None) & (2**64 - 1)) for d, t in [*ODD, *near]]
        group = {f: {d for d, g in prints if g == f and d is not None} for _, f in prints}
        changed = True
        while changed:
            changed = False
            for f in group:
                for g in group:
                    if (f ^ g).bit_count() <= 3 and group[f] != group[g]:
                        group[f] = group[g] = group[f] | group[g]
                        changed = True
        want = sorted((d or -1, f"{f:016x}", min(group[f], default=-1)) for d, f in prints)
        assert sorted((r["doc_id"] or -1, r["fingerprint"], r["component_id"] or -1) for r in got) == want
    first = Counter(r["doc_id"] for r in rows(first_of_each_group(docs)))
    assert first == Counter(min(g) for g in {frozenset(g) for g in group.values() if g}) + Counter({None: 1})
    assert near_copies(documents(ODD).limit(0)).count() == 0


def test_site_lines(spark, documents):
    pages = [(i, f"menu\ntext {i}\n\n footer ", "en", "a", 0) for i in range(10)]
    copies = [(20 + i, "copied page\nall of it", "en", "a", 0) for i in range(10)]
    odd = [(40, None, "en", "a", 0), (41, "", "en", None, 0), (42, "menu", "en", "a", 0), (43, "menu\nb", "en", "b", 0)]
    docs = documents([*pages, *copies, *odd]).withColumnRenamed("lang", "_site").withColumnRenamed("n_chars", "__lines")
    got = {r["doc_id"]: r for r in rows(drop_site_boilerplate(docs, ratio=0.5))}
    assert got[3]["_site"] == "en" and got[3]["__lines"] == 0
    assert got[3]["text"] == "text 3\n" and (got[3]["n_lines"], got[3]["n_dropped"]) == (4, 2)
    assert got[25]["text"] == "copied page\nall of it"
    assert got[40]["text"] is None and got[41]["text"] == "" and got[42]["text"] == "menu" and got[43]["text"] == "menu\nb"
    assert drop_site_boilerplate(documents(ODD).limit(0)).count() == 0


def test_benchmark_passages(spark, documents):
    item = "One two THREE four, five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Who? Me"), (3, None), (1, item), (12, item)], "item_id long, text string")
    texts = [*ODD, (50, f"so: {item.lower()}! who - me; who"), (51, "two three four five six seven eight nine ten")]
    found = rows(find_benchmark_passages(documents(texts), items))
    in_parts = rows(find_benchmark_passages(documents(texts), items, part_bytes=70))
    assert sorted(map(repr, found)) == sorted(map(repr, in_parts))
    got = {r["doc_id"]: r for r in found}
    assert [texts[-2][1][a:b] for a, b in got[50]["spans"]] == [f"{item.lower()}! who - me"]
    assert (got[50]["n_words"], got[50]["n_hit"], got[50]["n_items"]) == (16, 14, 3)
    assert got[50]["items_sha256"] == hashlib.sha256(b"1,12,2").hexdigest()
    assert not got[51]["contaminated"] and got[1]["n_words"] == 0
    assert {r["doc_id"] for r in rows(drop_contaminated(documents(texts), items))} == {d for d, _ in texts} - {50}
    assert drop_contaminated(documents(texts), items, part_bytes=1).count() == len(texts) - 1
    assert find_benchmark_passages(documents(texts), items.limit(0)).where("contaminated").count() == 0
    assert word_spans(b"a, Bc d!", np.array([False, True, True])) == [(3, 7)]


def test_tokens_match_the_library(spark, documents, vocabularies):
    from sentencepiece import SentencePieceProcessor

    path = f"{vocabularies}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in rows(count_tokens(documents(ODD), path)))
    assert got == Counter((d, len((t or "").encode()), len(model.encode(t or ""))) for d, t in ODD)


def test_packing_keeps_every_token(spark, documents, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/word_bpe_49k.json"
    got = sorted(rows(pack_documents(documents(ODD), path, limit=512)), key=lambda r: (r["sequence_id"], r["offset"]))
    end = Counter()
    for r in got:
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 512
    want = Counter()
    for doc, text in ODD:
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 512)):
            piece = np.array(ids[at : at + 512], "<u4")
            want[doc, k, at, len(piece), zlib.crc32(piece.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want


def test_no_filling_leaves_room_for_a_piece():
    assert fillings([30, 9], {30: 1, 9: 1}, 40) == [(30, 9)]


def test_a_filling_can_hold_thousands_of_short_pieces():
    assert fillings([900, 3, 1], {900: 1, 3: 700, 1: 5000}, 4096)[0] == (900, *[3] * 700, *[1] * 1096)


def test_bin_completion_beats_best_fit():
    plan = complete_bins({6: 1, 5: 2, 4: 1, 3: 2, 2: 2}, 10)
    assert sum(n for _, n in plan) == 3 and all(sum(s) <= 10 for s, _ in plan)


def test_repeated_starts():
    symbols = np.append(np.random.default_rng(2).integers(2, 4, 300), 0)
    seen = Counter(tuple(symbols[i : i + 6]) for i in range(296))
    assert repeated_starts(symbols, 6)[:296].tolist() == [seen[tuple(symbols[i : i + 6])] > 1 for i in range(296)]


@pytest.mark.parametrize("limit", [1000, 1])
def test_repeated_passages_match_all_windows(spark, documents, monkeypatch, limit):
    monkeypatch.setattr("strata.llm.repeated_passages.GROUP_LIMIT", limit)
    shared = prose(7, 60)
    texts = [*ODD[:10], *((60 + i, prose(80 + i, 40) + shared + prose(90 + i, 40)) for i in range(5)), (70, "To " * 75 + "of " * 20)]
    data = [(d, (t or "").encode()) for d, t in texts]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    want = Counter()
    for doc, b in data:
        hit = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                hit[i : i + 200] = b"\1" * 200
        left = bytes(c for c, h in zip(b, hit) if not h)
        want[doc, len(b), sum(hit), len(re.findall(b"\1+", hit)), hashlib.sha256(left).hexdigest()] += 1
    got = rows(drop_repeated_passages(documents(texts)).drop("kept"))
    assert Counter(tuple(r.values()) for r in got) == want


def test_language_model_prefers_known_texts(spark, documents):
    # Each word is mostly followed by the next one of the list, which only pairs of words can tell.
    steps = [np.cumsum(np.random.default_rng(i).choice([1, 1, 1, 5], 50)) for i in range(60)]
    texts = [*ODD, *((200 + i, " ".join(WORDS[k % len(WORDS)] for k in step)) for i, step in enumerate(steps))]
    got = rows(score_texts(documents(texts)))
    train = [t for d, t in texts if d is None or zlib.crc32(str(d).encode()) % 7 != 2]
    assert {r["train_tokens"] for r in got} == {sum(len((t or "").encode().split()) + 1 for t in train)}
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 40 and r["doc_id"] >= 200]
    assert held and all(r["score"] > r["base_score"] for r in held)
    assert all(r["n_tokens"] == 1 for r in got if r["doc_id"] in (1, 2, 3))
    # The add-one model, written out plainly; A-Z alone are folded.
    split = {d: [*(t or "").encode().lower().split(), None] for d, t in texts}
    seen = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    for r in got:
        words = split[r["doc_id"]]
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in seen for w in words))
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    assert score_texts(documents(ODD).limit(0)).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.vector_copies.BLOCK", 10)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    data = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base[:1] + 0.02 * rng.standard_normal((30, 16)), base[:5]]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*data, *odd]], "vec_id long, embedding array<float>, kept string")
    unit = np.array([v for _, v in data], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in rows(vector_copies(table))}
    assert [got[i]["n_links"] for i in range(len(data))] == (near.sum(axis=1) - 1).tolist()
    assert got[45]["component_id"] == 0 and got[71]["component_id"] == 1 and not got[71]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_accuracies_from_votes_alone():
    rng = np.random.default_rng(3)
    bad = rng.random(5000) < 0.3
    wrong = rng.random((5000, 8)) < np.linspace(0.05, 0.3, 8)
    votes = np.where(bad[:, None] ^ wrong, REJECT, ACCEPT)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share, _, posterior = estimate_accuracies(patterns, counts)
    assert abs(share[1] - 0.3) < 0.05 and ((posterior > 0.5)[back.ravel()] == bad).mean() > 0.95


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    even = labels.where("doc_id % 2 = 0")
    score = {r["doc_id"]: r["kept"] for r in rows(classify_quality(docs, even))}
    truth = [(score[r["doc_id"]], r["quality"] == 1 and r["toxic"] == 0) for r in rows(labels.where("doc_id % 2 = 1"))]
    assert np.mean([a == b for a, b in truth]) > 0.9
    kept = keep_good_documents(docs, even)
    assert kept.columns == docs.columns and kept.count() == sum(score.values())


def test_quality_on_odd_texts(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len(rows(classify_quality(documents(ODD), labels))) == len(ODD)
    assert classify_quality(documents(ODD).limit(0), labels).count() == 0


def test_audit_finds_each_damaged_record(spark):
    pages = [(i, f"http://site/{i}", prose(i, 200)) for i in range(300)] + [(5, None, None), (5, None, None), (None, "u", "b")]
    first = archive_records(spark.createDataFrame(pages, "page_id long, url string, html string"), 100)
    second = first.where("page_id is null or page_id <> 17").selectExpr(
        "archive", "offset", "page_id", "if(page_id = 250, concat(record, 'x'), record) as record"
    )
    assert sorted((r["page_id"], r["fault"]) for r in rows(audit_replicas(first, second))) == [(17, "missing"), (250, "altered")]
    assert [r["fault"] for r in rows(audit_replicas(second.where("page_id <> 250"), first.where("page_id <> 250")))] == ["extra"]
    assert audit_replicas(first, first).count() == audit_replicas(first.limit(0), first.limit(0)).count() == 0


def test_audit_sees_any_of_several_records_at_one_offset(spark):
    # Made-up records; each of the three is altered in turn.
    schema = "archive string, offset long, page_id long, record string"
    kept = [("a", 0, 1, "one"), ("a", 0, 1, "two"), ("a", 0, 1, "three"), ("a", 70_000, 2, "four")]
    first = spark.createDataFrame(kept, schema)
    assert audit_replicas(first, spark.createDataFrame(kept[::-1], schema)).count() == 0
    for i in range(3):
        changed = [(*r[:3], r[3] + "!") if k == i else r for k, r in enumerate(kept)]
        found = audit_replicas(first, spark.createDataFrame(changed, schema)).collect()
        assert [(r.offset, r.fault) for r in found] == [(0, "altered")]
