"""Picking documents from a table by a list of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepipes.session import cut_lineage

#: Most ids sent to every executor (8 bytes each plus hashing); longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _listed(docs: DataFrame, ids: DataFrame, id_col: str, how: str, broadcast_ids: int) -> DataFrame:
    ids = cut_lineage(ids.select(F.col(ids.columns[0]).alias(id_col)).distinct())
    right = F.broadcast(ids) if ids.count() <= broadcast_ids else ids
    return docs.join(right, id_col, how).select(docs.columns)


def without_documents(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id",
                      broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped`` (its first column).

    All rows of one id share its fate, and rows without an id stay.  The list
    is written once and counted: up to ``broadcast_ids`` it is broadcast, so
    that texts do not move; beyond that both sides are shuffled.
    """
    return _listed(docs, dropped, id_col, "left_anti", broadcast_ids)


def only_documents(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id",
                   broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """The rows of ``docs`` whose id is in ``wanted`` (its first column), found in the same way."""
    return _listed(docs, wanted, id_col, "left_semi", broadcast_ids)
