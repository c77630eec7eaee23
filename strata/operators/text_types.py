"""Which real type a text column could take without loss.

A value fits a type if it reads as that type and is written back as the same
text, so codes with leading zeros stay text. Each value falls into the class
of the narrowest types it fits; the classes are counted, and a small lattice
says which types hold which classes. Only these counts leave a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE, US_DATE = "DATE yyyy-MM-dd", "DATE MM/dd/yyyy"
ISO_TIME, US_TIME = "TIMESTAMP yyyy-MM-ddTHH:mm:ss.SSSZ", "TIMESTAMP MM/dd/yyyy hh:mm:ss AM/PM"
DIGITS = 38


def decimal(scale: int) -> str:
    return f"DECIMAL({DIGITS},{scale})"


# From narrow to wide; a column takes the first type that fits.
TYPES = ["BOOLEAN", "INT", "BIGINT", *map(decimal, range(DIGITS + 1)), ISO_DATE, US_DATE, ISO_TIME, US_TIME, "STRING"]
# Types that also hold all values of a narrower one, besides text.
WIDER = {"INT": ["BIGINT", decimal(0)], "BIGINT": [decimal(0)]}


def value_class(text: Column) -> Column:
    """The narrowest type that a value fits."""
    whole = text.rlike(r"\A(0|-?[1-9][0-9]{0,37})\z")
    fraction = F.regexp_extract(text, r"\A-?(?:0|[1-9][0-9]*)\.([0-9]+)\z", 1)
    digits = F.length(F.regexp_replace(text, r"\A-?0?\.|[-.]", ""))
    real = (fraction != "") & (digits <= DIGITS) & ~text.rlike(r"\A-[0.]+\z")

    def day(date: Column, layout: str) -> Column:
        return F.date_format(F.try_to_date(date, layout), layout) == date

    iso, us = day(F.left(text, F.lit(10)), "yyyy-MM-dd"), day(F.left(text, F.lit(10)), "MM/dd/yyyy")
    return (
        F.when(text.isin("true", "false"), "BOOLEAN")
        .when(~text.rlike(r"\A-?[0-9]"), "STRING")
        .when(whole & text.try_cast("int").isNotNull(), "INT")
        .when(whole & text.try_cast("bigint").isNotNull(), "BIGINT")
        .when(whole, decimal(0))
        .when(real, F.format_string(f"DECIMAL({DIGITS},%d)", F.length(fraction)))
        .when(text.rlike(r"\A\d{4}-\d\d-\d\d\z") & iso, ISO_DATE)
        .when(text.rlike(r"\A\d\d/\d\d/\d{4}\z") & us, US_DATE)
        .when(text.rlike(r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z") & iso, ISO_TIME)
        .when(text.rlike(r"\A\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z") & us, US_TIME)
        .otherwise("STRING")
    )


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if f.dataType.typeName() == "string"]


def class_counts(df: DataFrame, table_name: str) -> DataFrame:
    """How many values of each class every text column of a table holds, in one scan."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in text_columns(df)]))
    values = df.select(cells.alias("cell")).select("cell.*").where("value is not null")
    counts = values.groupBy("column_name", value_class(F.col("value")).alias("class")).agg(F.count("*").alias("n"))
    return counts.select(F.lit(table_name).alias("table_name"), "column_name", "class", "n")


def fitting_types(columns: DataFrame, counts: DataFrame) -> DataFrame:
    """For each of ``columns``: ``lossless_type``, ``main_type`` and ``misfits``.

    ``lossless_type`` is the first type that all values fit. ``main_type`` is
    the type other than text that most values fit, if more than half do, and
    ``misfits`` counts those that do not. Columns without values have NULL types.
    """
    spark = counts.sparkSession
    holds = [(c, TYPES.index(t), t) for c in TYPES for t in dict.fromkeys([c, *WIDER.get(c, []), "STRING"])]
    lattice = F.broadcast(spark.createDataFrame(holds, "class string, place int, type string"))
    fits = counts.join(lattice, "class").groupBy("table_name", "column_name", "place", "type").agg(F.sum("n").alias("fits"))
    best = F.min(F.when(F.col("type") != "STRING", F.struct(-F.col("fits"), "place", "type", "fits")))
    merged = fits.groupBy("table_name", "column_name").agg(
        F.max("fits").alias("all"), F.array_sort(F.collect_list(F.struct("place", "type", "fits"))).alias("types"), best.alias("best")
    )
    main = F.col("best.fits") * 2 > F.col("all")
    return columns.join(merged, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.expr("filter(types, t -> t.fits = all)[0].type").alias("lossless_type"),
        F.when(main, F.col("best.type")).when(F.col("all").isNotNull(), "STRING").alias("main_type"),
        F.when(main, F.col("all") - F.col("best.fits")).otherwise(0).cast("long").alias("misfits"),
    )
