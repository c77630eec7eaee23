"""As-of joins: each row with the latest earlier row of another table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_match(left: pa.Table, right: pa.Table, strict: bool) -> pa.Array:
    """For each row of ``left``, the place of the latest row of ``right`` with its key, or NULL."""
    sides = []
    for table, name in ((left, "left"), (right, "right")):
        side = table.select(["_key", "_time"]).to_pandas()
        side[name] = np.arange(len(side))
        sides.append(side.sort_values("_time", kind="stable"))
    found = pd.merge_asof(*sides, on="_time", by="_key", allow_exact_matches=not strict)
    return pa.array(found.sort_values("left")["right"].astype("Int64"), pa.int64())


def asof_join(
    left: DataFrame, right: DataFrame, by: str, time: str, take: str, strict: bool = False, span: int = 86_400_000_000
) -> DataFrame:
    """All rows of ``left`` with ``take`` from the latest row of ``right`` that has the same ``by``.

    ``time`` is a BIGINT in both tables. Rows of ``right`` at the same time
    match unless ``strict``. ``right`` must hold one row per ``by`` and
    ``time``, and rows of ``left`` without a key or time match nothing.

    Both tables are cut into spans of time and dealt out by key, and each pair
    of pieces is merged in order. So a key that holds many rows is spread over
    its spans. The last row of earlier spans is carried into a span first, which
    takes one small row for each key and span.
    """
    spark = left.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(df: DataFrame) -> DataFrame:
        key = F.col(by).cast("string")
        return df.withColumns({
            "_key": key, "_time": F.col(time), "_span": F.floor(F.col(time) / span), "_part": F.pmod(F.xxhash64(key), F.lit(parts)),
        })

    rows = dealt(left.where(F.col(by).isNotNull() & F.col(time).isNotNull()))
    other = dealt(right.where(F.col(by).isNotNull() & F.col(time).isNotNull())).select("_part", "_span", "_key", "_time", take)
    place = ["_part", "_key", "_span"]
    last = other.groupBy(*place).agg(F.max_by(F.struct("_time", take), "_time").alias("last"))
    asked = rows.select(*place).distinct().withColumn("last", F.lit(None).cast(last.schema["last"].dataType))
    earlier = Window.partitionBy("_part", "_key").orderBy("_span").rangeBetween(Window.unboundedPreceding, -1)
    carried = last.unionByName(asked).withColumn("last", F.last("last", ignorenulls=True).over(earlier))
    carried = carried.where("last is not null").dropDuplicates(place).select("_part", "_span", "_key", "last.*")

    hidden = ["_key", "_time", "_span", "_part"]
    taken = right.schema[take]
    schema = StructType([*left.schema.fields, taken])

    def merge(one: pa.Table, two: pa.Table) -> pa.Table:
        found = two.column(take).take(latest_match(one, two, strict))
        return one.drop_columns(hidden).append_column(take, found)

    groups = (df.groupBy("_part", "_span") for df in (rows, other.unionByName(carried)))
    joined = next(groups).cogroup(next(groups)).applyInArrow(merge, schema)
    alone = left.where(F.col(by).isNull() | F.col(time).isNull()).withColumn(take, F.lit(None).cast(taken.dataType))
    return joined.unionByName(alone)
