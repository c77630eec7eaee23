"""Pairs of sets that share most of their members."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(members: DataFrame, owner: str, member: str, least: Fraction) -> DataFrame:
    """Pairs of owners whose sets have a Jaccard similarity of at least ``least``.

    ``members`` has one row per owner and member, none of them NULL. Returns
    ``a``, ``b`` (a < b), ``shared``, ``all`` and ``similarity``.

    Members are put in order from rare to frequent. Two sets can only be
    similar enough if the first members of one, up to the number it may lack,
    hold one of the first members of the other. So only these are joined, and
    most members that very many sets have are never compared. Lengths and the
    place of the common member rule out further pairs before whole sets meet.
    """
    up, down = least.numerator, least.denominator
    sizes = members.groupBy(member).agg(F.count("*").alias("holders"))
    ordered = F.array_sort(F.collect_list(F.struct("holders", F.col(member).alias("member"))))
    sets = members.join(sizes, member).groupBy(F.col(owner).alias("owner")).agg(ordered.alias("members"))
    sets = sets.select("owner", F.transform("members", lambda m: m["member"]).alias("members"), F.size("members").alias("n"))

    # A set of n members shares at least n * least of them with a similar one.
    first = F.col("n") - F.ceil(F.col("n") * up / down).cast("int") + 1
    heads = sets.select("owner", "n", F.posexplode(F.slice("members", F.lit(1), first)).alias("place", "member"))
    a, b = heads.alias("a"), heads.alias("b")
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = a.join(
        b,
        (F.col("a.member") == F.col("b.member"))
        & (F.col("a.owner") < F.col("b.owner"))
        & (F.least("a.n", "b.n") * down >= F.greatest("a.n", "b.n") * up)
        & (most * (up + down) >= (F.col("a.n") + F.col("b.n")) * up),
    ).select(F.col("a.owner").alias("a"), F.col("b.owner").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return sets.select(F.col("owner").alias(name), F.col("members").alias(f"of_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a",
        "b",
        F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("shared"),
        F.size(F.array_union("of_a", "of_b")).cast("long").alias("all"),
    )
    return both.where(F.col("shared") * down >= F.col("all") * up).withColumn("similarity", F.col("shared") / F.col("all"))
