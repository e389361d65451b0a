"""Keeping the first row per key without a window.

``row_number()`` over a key window sends a hot key's rows to one task.  A
``min_by`` aggregate keeps the same row (the smallest ordering tuple) but is
combined map-side, so a key holding a large share of rows costs one small
partial result per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row with the smallest ``order_by`` tuple.

    ``order_by`` should identify a row, otherwise ties are broken arbitrarily.
    Columns keep their order.
    """
    columns = df.columns
    others = [c for c in columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order_by)).alias("_row"))
    return first.select(*keys, "_row.*").select(*columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` tuple."""
    others = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order_by)).alias("_row"))
    return last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
