"""Snapshot tables: full copies of a source table, one ``snapshot_no`` per copy.

A reference ``HEAD`` names the latest snapshot and ``HEAD^`` the one before
(``HEAD~n`` the n-th before).  Resolving a reference reads only the distinct
snapshot numbers; the chosen snapshot is then selected with a literal filter
that Parquet pushes down.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_reference(snapshots: DataFrame, ref: str, number_col: str = "snapshot_no") -> int | None:
    """The snapshot number a ``HEAD``, ``HEAD^``, ``HEAD~n`` reference names, or None."""
    m = re.fullmatch(r"HEAD(\^*)(?:~(\d+))?", ref.strip())
    if not m:
        raise ValueError(f"not a snapshot reference: {ref!r}")
    back = len(m.group(1)) + int(m.group(2) or 0)
    latest = snapshots.select(number_col).distinct().orderBy(F.col(number_col).desc()).limit(back + 1).collect()
    return latest[back][0] if len(latest) > back else None


def select_snapshot(snapshots: DataFrame, ref: str, columns: list[str],
                    number_col: str = "snapshot_no") -> DataFrame:
    """The rows of the referenced snapshot; empty (same schema) when it does not exist."""
    number = resolve_reference(snapshots, ref, number_col)
    chosen = snapshots.filter(F.col(number_col) == F.lit(number)) if number is not None \
        else snapshots.limit(0)
    return chosen.select(*columns)
