"""Secrets in all versions of all texts, with a ledger of what was scanned before.

Texts are known by the hash of their content. A distinct text is scanned once
for each version of each rule, however many paths and versions hold it and
however often the job runs; what was found is then joined back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "blob string, rules array<string>, found array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    @property
    def version(self) -> str:
        """Names the rule as it stands: a changed rule is a new version."""
        text = f"{self.pattern}\n{self.least}\n{self.group}"
        return f"{self.kind}@{hashlib.sha256(text.encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All scans recorded in a ledger folder; none if the folder does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_blobs(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each text (``blob``, ``text``, ``rules``) for the rule versions it names."""
    by_version = {r.version: r for r in rules}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("blob", pa.string()),
            ("rules", pa.list_(pa.string())),
            ("found", pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ])
        for batch in batches:
            versions = batch.column(2).to_pylist()
            found = []
            for i, names in enumerate(versions):
                text = batch.column(1)[i].as_py()
                found.append([
                    {"rule": v, "start": start, "end": end} for v in names for start, end in by_version[v].spans(text)
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(versions, schema[1].type), pa.array(found, schema[2].type)], schema=schema
            )

    return texts.select("blob", "text", "rules").mapInArrow(run, LEDGER)


def scan_versions(
    versions: DataFrame, ledger: str, keys: Sequence[str] = ("path", "version"), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Find the secrets of every version: its ``keys``, ``blob`` and ``found``.

    ``versions`` holds one row per historical version with its ``text``; other
    columns are not read. ``found`` is an array of (start, place, kind, end)
    in order of start, then of the rule's ``place`` in ``rules``; positions
    count characters, and ``end`` lies behind the last one.

    ``ledger`` is a folder in shared storage that this and later runs keep
    adding to. Only pairs of a text and a rule version that it lacks are
    scanned. Scans appear in it as a whole or not at all, so a run that broke
    off is simply repeated; should two runs scan the same text at once, its
    secrets still count once. Which texts are new is decided on hashes alone,
    and only those texts are fetched, by one chosen place where each occurs.
    So a text that fills a third of all rows is read once.

    A NULL text counts as empty, NULL keys are kept, and repeated rows give
    repeated results.
    """
    spark = versions.sparkSession
    current = {r.version: (i, r.kind) for i, r in enumerate(rules)}
    wanted = F.array(*[F.lit(v) for v in current])
    texts = versions.select(*keys, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = texts.select(
        F.struct(*keys).alias("key"), F.xxhash64(*keys).alias("spot"), F.sha2("text", 256).alias("blob"), "text"
    )
    scanned = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    scanned = scanned.where(F.col("rule").isin(*current)).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    todo = (
        named.groupBy("blob")
        .agg(F.min("spot").alias("spot"))
        .join(scanned, "blob", "left")
        .select("blob", "spot", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    new = named.select("blob", "spot", "text").join(todo.hint("shuffle_hash"), ["blob", "spot"])
    scan_blobs(new, rules).write.mode("append").parquet(ledger)

    rule_places = F.create_map(*[F.lit(x) for v, (i, _) in current.items() for x in (v, i)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (
        read_ledger(spark, ledger)
        .select("blob", F.explode("found").alias("s"))
        .where(F.col("s.rule").isin(*current))
        .select("blob", "s.start", rule_places[F.col("s.rule")].alias("place"), "s.end")
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", "place", kinds[F.col("place")].alias("kind"), "end"))).alias("found"))
    )
    return named.select("key", "blob").join(found, "blob", "left").select(
        "key.*", "blob", F.coalesce("found", F.expr("array()").cast(found.schema["found"].dataType)).alias("found")
    )


def secret_digest(scans: DataFrame, base: Sequence[str] = ("assign", "access", "hex")) -> DataFrame:
    """Counts per kind, a hash of the spans of the ``base`` kinds, and all spans as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return scans.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
