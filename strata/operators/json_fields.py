"""Which fields JSON messages hold, found from the messages themselves.

Most messages of a topic look alike. Spark reads each one as a VARIANT and
counts the different shapes; the fields are then listed once per shape. Only
messages that a shape does not describe fully are read one by one: those with
arrays, exponents or fractions of zeros, and those that are no JSON to Spark.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {str: "string", bool: "boolean", type(None): "null", list: "array"}


class Members(list):
    """The names and values of a JSON object, in order."""


def _members(pairs: list[tuple[str, object]]) -> Members:
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError("a name is repeated")
    return Members(pairs)


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def fields_of(text: str | None) -> dict[tuple[str | None, ...], frozenset[str]] | None:
    """The types at each path of one object, or None if ``text`` is not exactly one.

    The outermost object has the empty path. Numbers come as the names of
    their types, wrapped, because only their spelling tells them apart.
    """
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_members,
            parse_int=lambda _: ("integer",),
            parse_float=lambda _: ("decimal",),
            parse_constant=_no_constant,
        )
    except (ValueError, RecursionError):
        return None
    if type(value) is not Members:
        return None
    found: dict[tuple[str | None, ...], set[str]] = {}
    rest: list[tuple[tuple[str | None, ...], object]] = [((), value)]
    while rest:
        path, value = rest.pop()
        kind = "object" if type(value) is Members else value[0] if type(value) is tuple else TYPES[type(value)]
        found.setdefault(path, set()).add(kind)
        if type(value) is Members:
            # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
            rest += [((*path, name.encode("utf-8", "replace").decode()), v) for name, v in value]
        elif type(value) is list:
            rest += [((*path, None), v) for v in value]
    return {path: frozenset(kinds) for path, kinds in found.items()}


def is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing behind it.

    Spark stops reading after the first value. What may follow an array
    element differs from what may follow an object's member, so only a single
    value can be read in both places.
    """
    return (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"_":'), text, F.lit("}"))).isNotNull()
    )


def shapes(texts: DataFrame, column: str) -> DataFrame:
    """Texts that stand for all others with the same fields: ``text`` and how many there are (``n``)."""
    text = F.col(column).cast("string")
    shape = F.schema_of_variant(F.try_parse_json(text))
    told = (
        shape.startswith("OBJECT<") & ~shape.rlike("ARRAY|VARIANT|DOUBLE|`") & ~text.rlike(r"[0-9]\.0") & is_one_value(text)
    )
    # Digits do not change the type of a number, so they would only multiply the shapes.
    same = F.regexp_replace(F.regexp_replace(shape, r"DECIMAL\([0-9]+,0\)", "BIGINT"), r"DECIMAL\([0-9]+,[0-9]+\)", "DECIMAL")
    rows = texts.select(text.alias("text"), F.when(told, same).otherwise(text).alias("shape"), F.coalesce(told, F.lit(False)).alias("told"))
    return rows.groupBy("told", "shape").agg(F.min("text").alias("text"), F.count("*").alias("n")).select("text", "n")


def json_fields(texts: DataFrame, column: str) -> DataFrame:
    """``path``, sorted ``types`` and number of ``messages`` for each field of the JSON objects in a column.

    NULL in a path is any element of an array; the empty path counts all
    readable objects. Texts that are NULL or not exactly one object, or in
    which an object repeats a name, are left out. An object nested deeper than
    Python's JSON reader can follow (thousands of levels) counts as unreadable.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[tuple[str | None, ...], frozenset[str]]] = Counter()
            for text, n in zip(*(c.to_pylist() for c in batch.columns)):
                for field in (fields_of(text) or {}).items():
                    seen[field] += n
            columns = [[list(p) for p, _ in seen], [sorted(k) for _, k in seen], list(seen.values())]
            kinds = [pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "types", "n"])

    fields = shapes(texts, column).mapInArrow(run, "path array<string>, types array<string>, n long")
    return fields.groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.sum("n").alias("messages")
    )
