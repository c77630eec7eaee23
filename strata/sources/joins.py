"""Joins against dimension tables with a checked broadcast.

A broadcast copies one side to every executor, so it is only safe for a
side whose size is known to be small. ``join_small_dimension`` counts the
dimension first and broadcasts it only under a row bound; above the bound
it falls back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast explicitly.
BROADCAST_MAX_ROWS = 1_000_000


def join_small_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only if it has at most ``max_rows`` rows."""
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
