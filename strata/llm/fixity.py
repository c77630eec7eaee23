"""Fixity audit of web archives by Merkle trees over offset ranges.

Every record of an archive file is hashed, the records of each range of
offsets are hashed in order, and ranges are hashed into wider ranges up to one
root per file. Two replicas are compared from the roots down, and only ranges
that differ are followed to the records inside. Ranges are fixed by offset, so
a lost record changes its own branch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

LEAF_BYTES = 1 << 16
FANOUT = 16


def archive_records(pages: DataFrame, pages_per_file: int = 1000) -> DataFrame:
    """Lay pages out as WARC response records: ``archive``, ``offset``, ``page_id``, ``record``.

    Each file takes the pages of ``pages_per_file`` consecutive ids, in order of
    id. NULL addresses and bodies are empty; repeated rows are written again;
    pages without an id go into files by address.
    """
    body, url = F.coalesce(F.col("html").cast("string"), F.lit("")), F.coalesce(F.col("url").cast("string"), F.lit(""))
    number = F.coalesce(F.floor(F.col("page_id") / pages_per_file), -F.lit(1) - F.pmod(F.xxhash64(url, body), F.lit(4096)))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:sha256:"),
        F.sha2(F.concat_ws(" ", F.col("page_id"), url), 256),
        F.lit(">\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.format_string("pages-%d.warc", number).alias("archive"),
        F.col("page_id").cast("long"),
        F.concat(header, body, F.lit("\r\n\r\n")).alias("record"),
    )
    earlier = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(earlier), F.lit(0)))


def _leaves(records: DataFrame, name: str) -> DataFrame:
    """One row per archive and offset; records that share a place are hashed together."""
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    leaves = records.where("archive is not null and offset is not null").select(
        "archive", F.col("offset").cast("long").alias("at"), F.col("page_id").cast("long").alias("page_id"), digest.alias("hash")
    )
    # Sums of all four quarters of the hashes change with any record, in whatever order they come.
    quarters = [F.sum(F.conv(F.substring("hash", k, 16), 16, 10).cast("decimal(38,0)")).alias(f"q{k}") for k in (1, 17, 33, 49)]
    once = leaves.groupBy("archive", "at").agg(F.min("page_id").alias("page_id"), F.count("*").alias("n"), *quarters)
    joined = F.sha2(F.concat_ws(" ", "n", "q1", "q17", "q33", "q49"), 256)
    return stored(once.select("archive", "at", "page_id", joined.alias("hash")), name)


def _wider(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes of each range of ``width`` places in order."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "hash")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["at"], x["hash"])), " ")
    return nodes.groupBy("archive", F.floor(F.col("at") / width).alias("at")).agg(F.sha2(text, 256).alias("hash"))


def _differing(first: DataFrame, second: DataFrame) -> DataFrame:
    a, b = first.alias("a"), second.alias("b")
    same_place = (F.col("a.archive") == F.col("b.archive")) & (F.col("a.at") == F.col("b.at"))
    return a.join(b, same_place, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas of an archive differ.

    Both tables have ``archive``, ``offset``, ``page_id`` and ``record``; other
    columns are not read. Returns ``archive``, ``offset``, ``page_id`` and
    ``fault``: ``altered``, ``missing`` (from the second replica) or ``extra``.

    Rows without an archive or offset have no place and are left out. A NULL
    record is an empty one. All records at one offset are compared as a whole,
    in any order. Empty tables have no differences between them.
    """
    trees = []
    for name, records in (("first", first), ("second", second)):
        leaves = _leaves(records, f"fixity-{name}")
        trees.append([leaves, stored(_wider(leaves, LEAF_BYTES), f"fixity-{name}")])
    # As many levels as the longest file needs to end in a single root.
    most = max(t[1].agg(F.max("at")).first()[0] or 0 for t in trees)
    while most:
        most //= FANOUT
        for name, tree in zip(("first", "second"), trees):
            tree.append(stored(_wider(tree[-1], FANOUT), f"fixity-{name}"))
    bad = None
    for level in range(len(trees[0]) - 1, 0, -1):
        sides = [t[level] for t in trees]
        if bad is not None:
            sides = [_below(s, bad, FANOUT) for s in sides]
        found = _differing(*sides)
        bad = found.select(F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.at", "b.at").alias("range"))
        bad = stored(bad, "fixity-ranges")
    found = _differing(*(_below(t[0], bad, LEAF_BYTES) for t in trees))
    return found.select(
        F.coalesce("a.archive", "b.archive").alias("archive"),
        F.coalesce("a.at", "b.at").alias("offset"),
        F.coalesce("a.page_id", "b.page_id").alias("page_id"),
        F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("altered").alias("fault"),
    )


def _below(nodes: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """The nodes inside the given ranges."""
    return nodes.withColumn("range", F.floor(F.col("at") / width)).join(ranges, ["archive", "range"], "left_semi")
