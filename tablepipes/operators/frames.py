"""Whole-frame helpers for column sets, joins and unions that take more than one Spark call."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose whole name matches the regular expression ``pattern``."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.fullmatch(c)])


def map_columns_of_type(df: DataFrame, type_name: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column whose type is ``type_name`` (``"string"``, ``"bigint"``, ...)."""
    return df.select(*[fn(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == type_name
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def join_with_suffix(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                     suffix: str = "_right") -> DataFrame:
    """Join on shared key names; right columns that clash with left ones get ``suffix``."""
    clashes = (set(left.columns) & set(right.columns)) - set(on)
    renamed = right.select(*[F.col(c).alias(f"{c}{suffix}") if c in clashes else F.col(c) for c in right.columns])
    return left.join(renamed, list(on), how)


def join_on_different_keys(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                           how: str = "left") -> DataFrame:
    """Join ``left_on`` to ``right_on``; the right key columns are dropped from the result."""
    r = right.select(*[F.col(c).alias(f"_rk{i}") if c in right_on else F.col(c)
                       for i, c in enumerate(right.columns)])
    keys = {c: f"_rk{right.columns.index(c)}" for c in right_on}
    cond = reduce(lambda a, b: a & b, [left[lc] == r[keys[rc]] for lc, rc in zip(left_on, right_on)])
    return left.join(r, cond, how).drop(*keys.values())


def union_diagonal(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there. Repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def hash_key(*cols: str | Column) -> Column:
    """A signed 64-bit hash of the key columns (xxHash64, the same on every executor)."""
    return F.xxhash64(*cols)


def first_and_last(df: DataFrame, keys: Sequence[str], order_by: str, value: str,
                   where: Column | None = None) -> DataFrame:
    """Per key: ``first`` and ``last`` of ``value`` in ``order_by`` order, optionally among rows meeting ``where``.

    ``min_by``/``max_by`` combine map-side, so a hot key costs one partial row
    per task; a group with no row meeting ``where`` gives nulls.
    """
    order = F.col(order_by) if where is None else F.when(where, F.col(order_by))
    return df.groupBy(*keys).agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
