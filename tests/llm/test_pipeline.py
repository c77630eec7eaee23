"""The whole pipeline, stage by stage, and checks that need an independent count."""

import os
import re
import shutil

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from strata.llm.near_copies import near_copies
from strata.llm.vector_copies import vector_copies


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_equal_a_plain_count(spark, documents, small_dir):
    texts = [None, "", " \t", "One", "one TWO", "a b c d a b c", "É é\xa0x  y\nz", "x " * 500]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    got = {r.doc_id: r.fingerprint for r in near_copies(documents(list(enumerate(texts)))).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_close_vectors_are_found_near_the_limit(spark):
    """At least nine of ten pairs whose cosine lies just above the limit, and none below it."""
    rng = np.random.default_rng(8)
    one = rng.standard_normal((1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = rng.standard_normal(one.shape)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(1500) < 1000, 0.951, 0.949)[:, None]
    both = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * side])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_copies(table).collect()}
    assert sum(links[i] for i in range(1000)) >= 900
    assert not any(links[i] for i in range(1000, 1500))


def test_every_stage_works_on_what_the_one_before_kept(spark, small_dir, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    for name in ("benchmark", "labels"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    passage = " ".join(spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy("item_id").first().text.split())
    last = docs.agg({"doc_id": "max"}).first()[0]
    # Made-up rows: a copy, a NULL, a document around a benchmark item.
    clean = docs.where("length(text) > 600 and lang = 'en'").orderBy("doc_id").first()
    extra = [(last + 1, clean.text), (last + 2, None), (last + 3, f"{clean.text[:300]} {passage} {clean.text[300:]}")]
    docs.unionByName(spark.createDataFrame([(i, t, "en", "made", 0) for i, t in extra], docs.schema)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    kept, tables = spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tables)
        assert kept.columns == before.columns
        ids, left = ({r.doc_id for r in df.select("doc_id").collect()} for df in (before, kept))
        assert left <= ids and len(left) > len(ids) / 2, name
        if name == "near_copies":
            assert len(left & {clean.doc_id, last + 1}) <= 1
        if name == "decontamination":
            assert last + 3 not in left
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
