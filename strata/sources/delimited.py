r"""Lossless exchange of tables as delimited text.

Files have a header line, commas and double quotes. Inside text, a backslash
is written as ``\\``, a line feed as ``\n`` and a carriage return as ``\r``, and
NULL is a bare ``\N``. No value then spans two lines, so large files can be read
by several tasks, and NULL differs from empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARK = "\\N"
FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape_text(text: Column) -> Column:
    return _replace(_replace(_replace(text, "\\", "\\\\"), "\n", "\\n"), "\r", "\\r")


def unescape_text(text: Column) -> Column:
    # Pairs of backslashes are set aside first; a backslash left over starts a line-break mark.
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: _replace(_replace(p, "\\n", "\n"), "\\r", "\r")), "\\")


def _texts(df: DataFrame, schema: StructType, change) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else f.name for f in schema))


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text files, replacing what an earlier run wrote to ``path``."""
    _texts(df, df.schema, escape_text).write.mode("overwrite").options(**FORMAT).csv(path)


def load_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load files of ``write_delimited`` with declared column types; a value of another type fails the load."""
    rows = spark.read.schema(schema).options(**FORMAT, mode="FAILFAST", enforceSchema=False).csv(path)
    return _texts(rows, schema, unescape_text)
