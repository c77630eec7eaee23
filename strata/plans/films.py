"""Films and their casts: who works together, and how a cast was rated before release."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tiers import QUALITY_LABELS
from strata.operators.set_similarity import similar_sets
from strata.plans.actors import ACTORS_SCD_BACKFILL_SQL, actors_scd_backfill
from strata.sources.tables import read_table


def similar_filmographies(spark: SparkSession, tables_dir: str, least: Fraction = Fraction(1, 5)) -> DataFrame:
    """Pairs of actors who share at least a fifth of all films that either of them has."""
    cast = read_table(spark, tables_dir, "actor_films").select("actorid", "filmid").distinct()
    return similar_sets(cast, "actorid", "filmid", least).select(
        F.col("a").alias("actorid_a"),
        F.col("b").alias("actorid_b"),
        F.col("shared").alias("shared_films"),
        F.col("all").alias("all_films"),
        "similarity",
    )


def film_cast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film, how many of its actors held each quality class in the year before it.

    The classes come from the actors' type-2 history, so a film's own ratings
    never count.
    """
    cast = read_table(spark, tables_dir, "actor_films").select("actorid", "filmid", "year").distinct()
    history = actors_scd_backfill(spark, tables_dir).select("actorid", "quality_class", "start_date", "end_date")
    before = (F.col("c.year") - 1).between(F.col("h.start_date"), F.col("h.end_date"))
    rated = cast.alias("c").join(history.alias("h"), (F.col("c.actorid") == F.col("h.actorid")) & before, "left")
    known, label = F.col("h.actorid").isNotNull(), F.col("h.quality_class")
    return rated.groupBy("c.filmid").agg(
        F.count("*").alias("cast_size"),
        *[F.count_if(label == name).alias(name) for name in QUALITY_LABELS],
        F.count_if(known & label.isNull()).alias("unrated"),
        F.count_if(~known).alias("newcomers"),
    )


SIMILAR_FILMOGRAPHIES_SQL = """
WITH c AS (SELECT DISTINCT actorid, filmid FROM actor_films), n AS (SELECT actorid, count(*) AS n FROM c GROUP BY 1),
s AS (
  SELECT a.actorid AS a, b.actorid AS b, count(*) AS shared FROM c a JOIN c b ON a.filmid = b.filmid AND a.actorid < b.actorid GROUP BY 1, 2
)
SELECT a AS actorid_a, b AS actorid_b, shared AS shared_films, x.n + y.n - shared AS all_films, shared / (x.n + y.n - shared) AS similarity
FROM s JOIN n x ON x.actorid = a JOIN n y ON y.actorid = b WHERE 5 * shared >= x.n + y.n - shared
"""

FILM_CAST_QUALITY_SQL = f"""
WITH h AS ({ACTORS_SCD_BACKFILL_SQL}), c AS (SELECT DISTINCT actorid, filmid, year FROM actor_films)
SELECT filmid, count(*) AS cast_size,
  {", ".join(f"count(*) FILTER (WHERE quality_class = '{label}') AS {label}" for label in QUALITY_LABELS)},
  count(*) FILTER (WHERE h.actorid IS NOT NULL AND quality_class IS NULL) AS unrated,
  count(*) FILTER (WHERE h.actorid IS NULL) AS newcomers
FROM c LEFT JOIN h ON h.actorid = c.actorid AND c.year - 1 BETWEEN start_date AND end_date GROUP BY 1
"""
