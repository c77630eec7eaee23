"""Quality classification of documents from weak labels.

Several simple labellers look at a text and vote to accept or reject it, or
abstain. Their accuracies are estimated without true labels by expectation
maximisation over the votes of all documents; this needs only the number of
documents with each combination of votes. The resulting posteriors train a
linear scorer over hashed words and votes on a bounded sample of documents,
and the scorer decides about every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, text_blocks

ABSTAIN, ACCEPT, REJECT = 0, 1, 2
LABELLERS = ("capitals", "symbols", "repetition", "runs", "word_length", "word_ends", "insult", "insults")
BUCKETS = 1 << 16
SLOTS = 3 * len(LABELLERS)

UPPER = np.isin(np.arange(256), list(range(0x41, 0x5B)))
LETTER = UPPER | np.isin(np.arange(256), list(range(0x61, 0x7B))) | (np.arange(256) >= 0x80)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# Signs that a word may end with: anything but letters, digits and space.
SIGN = ~(LETTER | SPACE | np.isin(np.arange(256), list(range(0x30, 0x3A))))
SYMBOL = np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~"))


def _vote(value: float, accept: float, reject: float) -> int:
    return REJECT if value > reject else ACCEPT if value < accept else ABSTAIN


def votes(text: bytes, words: list[bytes], distinct: set[bytes], insults: frozenset[bytes]) -> tuple[int, ...]:
    """The votes of all labellers, in the order of ``LABELLERS``."""
    if not words:
        return (ABSTAIN,) * len(LABELLERS)
    data = np.frombuffer(text, np.uint8)
    counts = np.bincount(data, minlength=256)
    letters, n = max(1, int(counts[LETTER].sum())), len(words)
    found = len(distinct & insults)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n
    ends = (int((SIGN[data[:-1]] & SPACE[data[1:]]).sum()) + int(SIGN[data[-1]])) / n
    length = letters / n
    return (
        _vote(counts[UPPER].sum() / letters, 0.2, 0.4) if n > 3 else ABSTAIN,
        _vote(counts[SYMBOL].sum() / len(text), 0.01, 0.04),
        _vote(1 - len(distinct) / n, 0.6, 0.8) if n > 20 else ABSTAIN,
        _vote(repeated, 0.05, 0.15) if n > 5 else ABSTAIN,
        REJECT if length > 20 or length < 1.5 else ACCEPT if 3 <= length <= 12 else ABSTAIN,
        _vote(ends, 0.35, 0.6) if n > 5 else ABSTAIN,
        REJECT if found else ACCEPT,
        REJECT if found > 1 else ACCEPT,
    )


def _read(text: bytes | None, insults: frozenset[bytes]) -> tuple[tuple[int, ...], set[bytes]]:
    words = (text or b"").lower().split()
    distinct = set(words)
    return votes(text or b"", words, distinct, insults), distinct


def insult_words(docs: DataFrame, labels: DataFrame, rows: int = 20_000, most: int = 2_000) -> frozenset[bytes]:
    """Words that stand in toxic documents and hardly ever in others.

    Learned from at most ``rows`` labelled documents, chosen by a hash of their
    id; at most ``most`` words are kept, the most frequent first.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = marked.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` ids go to every worker, so that no text is shuffled.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    found = words.where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    least = max(3, (chosen.agg(F.sum("toxic")).first()[0] or 0) // 200)
    top = found.where((F.col("toxic") >= least) & (F.col("toxic") > 0.95 * F.col("n")))
    return frozenset(r["word"].encode() for r in top.orderBy(F.desc("toxic"), "word").limit(most).collect())


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns (rows) and how often each occurs.

    Returns the share of good and bad documents, the chance of every vote by
    class and labeller, and each pattern's posterior of being bad. Starts from
    the belief that a text with any vote to reject is bad.
    """
    bad = np.where((patterns == REJECT).any(axis=1), 0.95, 0.05)
    # An abstention says nothing about a text.
    onehot = np.eye(3)[patterns][:, :, 1:]
    # A labeller is taken to be right more often than wrong, with the weight of a few documents.
    prior = np.array([[4.0, 0.1], [1.0, 3.0]])[:, None, :]
    for _ in range(rounds):
        weight = np.stack([(1 - bad) * counts, bad * counts])
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.einsum("cp,plv->clv", weight, onehot) + prior
        chance /= chance.sum(axis=2, keepdims=True)
        logs = np.einsum("plv,clv->cp", onehot, np.log(chance)) + np.log(share)[:, None]
        now = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(now - bad).max() < 1e-6:
            break
        bad = now
    return share, chance, bad


def features(pattern: tuple[int, ...], distinct: set[bytes]) -> tuple[np.ndarray, float]:
    """Slots of the votes, then hashed words; and the weight of a single word."""
    words = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % BUCKETS + SLOTS
    return words, 1 / max(1.0, len(distinct))


def fit_scorer(rows: list[tuple[tuple[int, ...], np.ndarray, float]], steps: int = 100) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the bias."""
    n = len(rows)
    weights = np.zeros(SLOTS + BUCKETS + 1)
    if not n:
        return weights
    voted = np.array([[3 * i + v for i, v in enumerate(p)] for p, _, _ in rows])
    sizes = np.array([len(w) for _, w, _ in rows])
    words, owner = np.concatenate([w for _, w, _ in rows]), np.repeat(np.arange(n), sizes)
    each, target = 1 / np.maximum(1, sizes)[owner], np.array([t for _, _, t in rows])
    last, momentum = weights.copy(), 0.9
    for _ in range(steps):
        ahead = weights + momentum * (weights - last)
        score = ahead[voted].sum(axis=1) + np.bincount(owner, ahead[words] * each, n) + ahead[-1]
        error = 1 / (1 + np.exp(-score)) - target
        slope = np.bincount(words, error[owner] * each, len(weights))
        slope += np.bincount(voted.ravel(), np.repeat(error, voted.shape[1]), len(weights))
        slope[-1] = error.sum()
        last, weights = weights, ahead - 0.4 * (slope / n + 1e-5 * ahead)
    return weights


class QualityModel:
    """What a worker needs to score texts."""

    def __init__(self, insults: frozenset[bytes], posterior: dict[tuple[int, ...], float], weights: np.ndarray):
        self.insults, self.posterior, self.weights = insults, posterior, weights

    def score(self, text: bytes | None) -> tuple[float, float]:
        """Posterior of the votes and the scorer's own chance that the text is bad."""
        pattern, distinct = _read(text, self.insults)
        words, each = features(pattern, distinct)
        total = self.weights[[3 * i + v for i, v in enumerate(pattern)]].sum() + self.weights[-1]
        total += self.weights[words].sum() * each
        return self.posterior.get(pattern, 0.5), float(1 / (1 + np.exp(-total)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel:
    """Estimate the labellers on all documents and train the scorer on at most ``sample`` of them.

    ``labels`` serves only to learn insulting words; it may be empty.
    """
    insults = insult_words(docs, labels)
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            found = [bytes(_read(t, insults)[0]) for t in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["doc_id", "votes"])

    voted = stored(columns.mapInArrow(vote, "doc_id long, votes binary"), "quality-votes")
    # At most one row for each combination of votes.
    seen = voted.groupBy("votes").count().orderBy("votes").collect()
    patterns = [tuple(r["votes"]) for r in seen]
    counts = np.array([r["count"] for r in seen], float)
    bad = estimate_accuracies(np.array(patterns).reshape(-1, len(LABELLERS)), counts)[2] if seen else []
    posterior = dict(zip(patterns, map(float, bad)))

    chosen = voted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id").distinct()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found = [_read(t, insults) for t in texts]
            words = [features(p, d)[0].astype("<i4").tobytes() for p, d in found]
            yield pa.RecordBatch.from_arrays([pa.array([bytes(p) for p, _ in found]), pa.array(words)], ["votes", "words"])

    texts = columns.join(F.broadcast(chosen), "doc_id").mapInArrow(read, "votes binary, words binary")
    rows = [
        (tuple(r["votes"]), np.frombuffer(r["words"], "<i4").astype(np.int64), posterior[tuple(r["votes"])])
        for r in texts.toLocalIterator()
    ]
    return QualityModel(insults, posterior, fit_scorer(rows))


def _scorer(docs: DataFrame, model: QualityModel) -> Callable[[], QualityModel]:
    shared = docs.sparkSession.sparkContext.broadcast((model.insults, model.posterior, model.weights))
    return lambda: QualityModel(*shared.value)


def classify_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Score every document: ``doc_id``, ``weak_label``, ``score`` and ``kept``.

    ``weak_label`` is the posterior of the votes and ``score`` the scorer's
    chance that the document is junk or toxic; ``kept`` is ``score <= limit``.

    Only ``doc_id`` and ``text`` are read. On NULL, empty and blank texts all
    labellers abstain. Repeated rows are scored one by one. An empty table
    gives an empty result.
    """
    scorer = _scorer(docs, fit_quality_model(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = scorer()
        for ids, texts in text_blocks(batches):
            label, score = zip(*map(model.score, texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(label), pa.array(score)], ["doc_id", "weak_label", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = columns.mapInArrow(run, "doc_id long, weak_label double, score double")
    return scored.withColumn("kept", F.col("score") <= limit)


def keep_good_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    scorer, text = _scorer(docs, fit_quality_model(docs, labels)), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = scorer()
        for batch in batches:
            texts = batch.column(text).cast(pa.large_binary())
            yield batch.filter(pa.array([model.score(t.as_py())[1] <= limit for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
