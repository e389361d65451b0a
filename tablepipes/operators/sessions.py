"""Gap-based sessionization that survives one user holding a large share of events.

Rules: order each user's events by time (then a tie-break); ``timediff`` is
the gap to the previous event in whole minutes, truncated; an event opens a
session when it is the user's first, or when the gap exceeds ``gap_minutes``
and the event is not exempt (a purchase never opens a session, but the next
gap is still measured from it).

Plan.  Partitioning the window by user alone would put a hot user's whole
history in one task.  Events are shuffled once, by ``(user, time bucket)``,
and everything local to a bucket is computed in that window: gaps inside the
bucket and a running count of sessions opened after its first event.  Only
the first event of a bucket depends on earlier buckets (its gap is measured
from the previous bucket's last event), so each bucket is reduced to one
summary row (first and last time, first action, sessions opened inside).  A
window over the summaries, whose per-user size is bounded by the number of
buckets, decides whether each bucket's first event opens a session and how
many sessions earlier buckets opened.  Global session numbers come from
per-user session counts and :func:`tablepipes.operators.numbering.prefix_offsets`.
The summaries join back on ``(user, bucket)``, the partitioning the events
already have, as a merge join, so the events never move a second time (and
are never broadcast).

Reports on whole sessions need no such join.  :func:`session_pieces` reduces
the events of a bucket to one row for each part of a session in it, with
measures that can be merged, and :func:`merge_pieces` joins the pieces that
continue a session of an earlier bucket.  The events are read once, and when
events are added only the pieces of their buckets change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import whole_minutes
from tablepipes.operators.numbering import prefix_offsets
from tablepipes.session import cut_lineage


def _opening(gap_minutes: int, exempt_action: str | None) -> Callable[[Column, Column], Column]:
    """Whether an event with this gap before it and this action opens a session."""
    def opens(gap: Column, action: Column) -> Column:
        cond = gap > gap_minutes
        if exempt_action is not None:
            cond = cond & ~action.eqNullSafe(F.lit(exempt_action))
        return F.coalesce(cond, F.lit(False))

    return opens


def time_bucket(time: Column, unit: str = "hour") -> Column:
    """The bucket of an event; those without a readable time come last and stay in the user's last session."""
    return F.coalesce(F.date_trunc(unit, time), F.lit("9999-12-31").cast("timestamp"))


def _marked(events: DataFrame, user_col: str, time_col: str, order_cols: tuple[str, ...], tiebreak_cols: tuple[str, ...],
            action_col: str, exempt_action: str | None, gap_minutes: int, bucket_unit: str) -> DataFrame:
    """Events with their bucket and how many sessions the bucket's later events have opened so far."""
    ordered = Window.partitionBy(user_col, "_bucket").orderBy(time_col, *order_cols, *tiebreak_cols)
    opens = _opening(gap_minutes, exempt_action)
    return events.withColumn("_bucket", time_bucket(F.col(time_col), bucket_unit)) \
        .withColumn("_first", F.row_number().over(ordered) == 1) \
        .withColumn("_local_gap", whole_minutes(F.lag(time_col).over(ordered), F.col(time_col))) \
        .withColumn("_opens_inside", F.when(~F.col("_first") & opens(F.col("_local_gap"), F.col(action_col)), 1)
                    .otherwise(0)) \
        .withColumn("_inside_seq", F.sum("_opens_inside").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))


def sessionize(events: DataFrame, *, user_col: str = "user_id", time_col: str = "timestamp",
               order_cols: tuple[str, ...] = ("event_id",), tiebreak_cols: tuple[str, ...] = (),
               action_col: str = "user_action", exempt_action: str | None = "purchase",
               gap_minutes: int = 30, bucket_unit: str = "hour", number_globally: bool = True) -> DataFrame:
    """Add ``timediff``, ``session_seq`` (per user, from 1) and ``session`` (dense, global).

    ``session`` numbers all sessions from 1 in order of ``(user, session_seq)``,
    comparing users as stored (text users compare as text).  Rows tied on
    ``(time, *order_cols)`` never open a session after the first of them, so
    repeats share a session.
    """
    ts = F.col(time_col)
    keys = [user_col, "_bucket"]

    marked = _marked(events, user_col, time_col, order_cols, tiebreak_cols, action_col, exempt_action, gap_minutes,
                     bucket_unit)
    summary = marked.groupBy(*keys).agg(
        F.min(time_col).alias("_first_ts"), F.max(time_col).alias("_last_ts"),
        F.max(F.when(F.col("_first"), F.col(action_col))).alias("_first_action"),
        F.sum("_opens_inside").alias("_opened_inside"))
    by_bucket = Window.partitionBy(user_col).orderBy("_bucket")
    carried = F.lag("_last_ts").over(by_bucket)
    opens = _opening(gap_minutes, exempt_action)
    summary = summary.withColumn("_carried_prev", carried) \
        .withColumn("_first_opens", F.when(F.col("_carried_prev").isNull() | opens(
            whole_minutes(F.col("_carried_prev"), F.col("_first_ts")), F.col("_first_action")), 1).otherwise(0)) \
        .withColumn("_opened", F.col("_opened_inside") + F.col("_first_opens"))
    bucket_base = summary.select(
        *keys, "_carried_prev", "_first_opens", "_opened",
        F.coalesce(F.sum("_opened").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_bucket_base"))
    if number_globally:
        bucket_base = cut_lineage(bucket_base)
        per_user = bucket_base.groupBy(user_col).agg(F.sum("_opened").alias("_sessions"))
        user_base = prefix_offsets(per_user, [user_col], "_sessions", out_col="_user_base")
        bucket_base = bucket_base.join(user_base.select(user_col, "_user_base"), user_col)
    out = marked.join(bucket_base.drop("_opened").hint("shuffle_merge"), keys) \
        .withColumn("timediff", F.when(F.col("_first"), whole_minutes(F.col("_carried_prev"), ts))
                    .otherwise(F.col("_local_gap"))) \
        .withColumn("session_seq", (F.col("_bucket_base") + F.col("_first_opens") + F.col("_inside_seq"))
                    .cast("long"))
    if number_globally:
        out = out.withColumn("session", (F.col("_user_base") + F.col("session_seq")).cast("long"))
    return out.drop("_bucket", "_first", "_local_gap", "_opens_inside", "_inside_seq", "_carried_prev",
                    "_first_opens", "_bucket_base", "_user_base")


@dataclass(frozen=True)
class Measure:
    """What to know about a session: an aggregate over events, and the function that merges its values."""

    over_events: Column
    merge: Callable[[str], Column]


def session_pieces(events: DataFrame, measures: dict[str, Measure], *, user_col: str = "user_id",
                   time_col: str = "timestamp", order_cols: tuple[str, ...] = ("event_id",),
                   tiebreak_cols: tuple[str, ...] = (), action_col: str = "user_action",
                   exempt_action: str | None = "purchase", gap_minutes: int = 30, bucket_unit: str = "hour") -> DataFrame:
    """One row per user, time bucket and part of a session in it, by the rules of :func:`sessionize`.

    Besides the measures a piece keeps its first and last time and its first
    action, which decide whether it continues the session before it.
    """
    marked = _marked(events, user_col, time_col, order_cols, tiebreak_cols, action_col, exempt_action, gap_minutes,
                     bucket_unit)
    return marked.groupBy(user_col, "_bucket", "_inside_seq").agg(
        F.min(time_col).alias("_first_ts"), F.max(time_col).alias("_last_ts"),
        F.max(F.when(F.col("_first"), F.col(action_col))).alias("_first_action"),
        *[measure.over_events.alias(name) for name, measure in measures.items()])


def merge_pieces(pieces: DataFrame, measures: dict[str, Measure], *, user_col: str = "user_id",
                 exempt_action: str | None = "purchase", gap_minutes: int = 30, number_globally: bool = False) -> DataFrame:
    """One row per session: user, ``session_seq`` (from 1), the measures, and on request the dense ``session`` number."""
    ordered = Window.partitionBy(user_col).orderBy("_bucket", "_inside_seq")
    gap = whole_minutes(F.lag("_last_ts").over(ordered), F.col("_first_ts"))
    opened = (F.col("_inside_seq") > 0) | (F.row_number().over(ordered) == 1) \
        | _opening(gap_minutes, exempt_action)(gap, F.col("_first_action"))
    sessions = pieces.withColumn("_opened", opened.cast("long")) \
        .withColumn("session_seq", F.sum("_opened").over(ordered.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(user_col, "session_seq").agg(*[measure.merge(name).alias(name) for name, measure in measures.items()])
    if not number_globally:
        return sessions
    sessions = cut_lineage(sessions)
    per_user = sessions.groupBy(user_col).agg(F.max("session_seq").alias("_sessions"))
    before = prefix_offsets(per_user, [user_col], "_sessions", out_col="_before").select(user_col, "_before")
    return sessions.join(before, user_col).withColumn("session", F.col("_before") + F.col("session_seq")).drop("_before")
