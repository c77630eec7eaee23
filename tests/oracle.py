"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else norm(float(v), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return repr(row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, digits: int = 6, ordered_by: list[str] | None = None) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows.

    Returns the number of rows compared.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = sorted((tuple(norm(x, digits) for x in r) for r in s_rows), key=_key)
    d = sorted((tuple(norm(x, digits) for x in r) for r in d_rows), key=_key)
    if s != d:
        s_set, d_set = set(s), set(d)
        only_s = [r for r in s if r not in d_set][:5]
        only_d = [r for r in d if r not in s_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(s)} vs sql {len(d)}\nonly spark: {only_s}\nonly sql: {only_d}"
        )
    if ordered_by:
        idx = [s_cols.index(c) for c in ordered_by]
        seq = [tuple(norm(r[i], digits) for i in idx) for r in s_rows]
        assert seq == sorted(seq, key=_key) or seq == sorted(seq, key=_key, reverse=True)
    return len(s)
