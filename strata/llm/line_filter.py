"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _line_keys(lines: str) -> str:
    """One hash for each line that is not blank; surrounding spaces do not count."""
    return f"transform(filter({lines}, l -> trim(l) <> ''), l -> xxhash64(trim(l)))"


def site_boilerplate(pages: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of lines found on more than ``ratio`` of its pages.

    A site has at most (mean lines of a page / ratio) such lines, so each array
    is short. A line counts once a page, and pages with equal text count once:
    whole copies are no boilerplate.
    """
    keys = F.expr(f"array_distinct({_line_keys(f'split(`{text}`, chr(10), -1)')})")
    lines = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), keys.alias("keys"))
    lines = lines.dropDuplicates(["site", "page"])
    totals = lines.groupBy("site").agg(F.count("*").alias("pages"))
    counts = lines.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= min_pages).join(
        totals, counts["site"].eqNullSafe(totals["site"]) & (F.col("n") > ratio * F.col("pages"))
    )
    return common.groupBy(counts["site"].alias("_site")).agg(F.collect_list("key").alias("_common"))


def drop_site_boilerplate(
    pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Drop lines that stand on more than ``ratio`` of a site's pages, and on ``min_pages`` at least.

    A page of which no line would be left stays whole, as a copy of other pages.
    Returns all rows and columns of ``pages`` with the shortened ``text``, and
    ``n_lines`` and ``n_dropped`` behind them (columns of these names are
    replaced). Lines that stay keep their order and spacing.

    NULL texts stay NULL and have no lines; blank lines are never dropped. Rows
    with a NULL site form a site of their own. Repeated rows count as one page.
    An empty table gives an empty result.
    """
    common = stored(site_boilerplate(pages, site, text, ratio, min_pages), "site-boilerplate")
    plain = pages.drop("n_lines", "n_dropped")
    # Longer than any name in the table, so that no column of it is lost.
    own = "_" * (1 + max(map(len, plain.columns)))
    site_of, common_of, lines, kept = (f"{own}{name}" for name in ("site", "common", "lines", "kept"))
    common = common.toDF(site_of, common_of)
    left = F.expr(f"filter(`{lines}`, l -> trim(l) = '' or not array_contains(`{common_of}`, xxhash64(trim(l))))")
    whole = F.col(common_of).isNull() | ~F.exists(kept, lambda line: F.trim(line) != "")
    return (
        plain.join(common, F.col(site).eqNullSafe(F.col(site_of)), "left")
        .withColumn(lines, F.expr(f"split(`{text}`, chr(10), -1)"))
        .withColumn(kept, left)
        .withColumn(kept, F.when(whole, F.col(lines)).otherwise(F.col(kept)))
        .withColumn(text, F.array_join(kept, "\n"))
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("n_dropped", F.coalesce(F.size(lines) - F.size(kept), F.lit(0)))
        .select(*plain.columns, "n_lines", "n_dropped")
    )
