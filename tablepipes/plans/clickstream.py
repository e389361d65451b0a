"""Clickstream jobs over rotated web, cart and purchase activity logs.

The timeline is built from ``log_lines`` rows: lines are tagged with their
stream, parsed against the stream's format, and valid lines become events
with a common ``user_action`` and UTC times.  Sessions, per-session metrics
and the daily reports are computed from that timeline.

Job functions named like the reports take ``(spark, folder)`` and read the
landed tables of that folder; the transforms they chain take DataFrames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import duration_text, utc_instant, whole_seconds
from tablepipes.operators.sessions import Measure, merge_pieces, session_pieces, sessionize
from tablepipes.session import scratch_path
from tablepipes.sinks.compaction import FILE_BYTES, merge_small_files
from tablepipes.sinks.writers import JdbcTarget, read_table_at, replace_table, stored_table
from tablepipes.sources.log_files import (
    host_of,
    lines_modified_after,
    parse_log_lines,
    parse_log_lines_flagged,
    scan_log_streams,
    stream_of,
)
from tablepipes.tables import read_or_empty, read_table

TIMELINE_COLUMNS = ["log_file", "line_no", "message", "timestamp", "event_id", "user_id",
                    "user_action", "time_pretty"]
SESSIONIZED_COLUMNS = ["log_file", "line_no", "user_id", "event_id", "timestamp", "user_action",
                       "timediff", "session_seq", "session"]
SESSION_GAP_MINUTES = 30
HISTORY_COLUMNS = [*TIMELINE_COLUMNS, "batch_time"]
HISTORY_SCHEMA = ("log_file string, line_no bigint, message string, timestamp timestamp_ntz, event_id string, "
                  "user_id string, user_action string, time_pretty string, batch_time timestamp_ntz, _day date")


# ---------------------------------------------------------------- transforms

def timeline_from_parsed(parsed: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Valid parsed lines as events: UTC ``timestamp``, ``user_action`` and ``time_pretty``."""
    ts = utc_instant(F.col("timestamp"))
    action = F.when(F.col("stream") == "cart",
                    F.concat(F.col("event_type"), F.lit("_"), F.col("cart_action"))) \
        .otherwise(F.col("event_type"))
    return parsed.filter("is_valid").select(
        "log_file", "line_no", "message", ts.alias("timestamp"), "event_id", "user_id",
        action.alias("user_action"), F.date_format(ts, "yyyy-MM-dd HH:mm").alias("time_pretty"),
        *extra_cols)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """``log_lines`` rows to the unified event timeline (invalid lines left out)."""
    return timeline_from_parsed(parse_log_lines_flagged(lines, valid_only=True))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines of the three streams that do not match their stream's format."""
    return parse_log_lines_flagged(lines).filter(~F.col("is_valid")) \
        .select("stream", "log_file", "line_no", "message")


def sessionize_timeline(timeline: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Timeline rows with ``timediff``, ``session_seq`` and the global ``session`` number."""
    out = sessionize(timeline, user_col="user_id", time_col="timestamp", order_cols=("event_id",),
                     tiebreak_cols=("log_file", "line_no"), action_col="user_action",
                     exempt_action="purchase", gap_minutes=gap_minutes)
    return out.select(*SESSIONIZED_COLUMNS)


def session_measures(**over_events: tuple[Column, Callable]) -> dict[str, Measure]:
    """Measures by name, each an aggregate over events and the aggregate that merges it."""
    return {name: Measure(*pair) for name, pair in over_events.items()}


def whole_sessions(timeline: DataFrame, measures: dict[str, Measure], number_globally: bool = False) -> DataFrame:
    """One row per session with its measures, from a single pass over the timeline."""
    pieces = session_pieces(timeline, measures, tiebreak_cols=("log_file", "line_no"), gap_minutes=SESSION_GAP_MINUTES)
    return merge_pieces(pieces, measures, gap_minutes=SESSION_GAP_MINUTES, number_globally=number_globally)


def _activity_measures() -> dict[str, Measure]:
    action, ts = F.col("user_action"), F.col("timestamp")
    is_purchase = action.startswith("purchase")
    return session_measures(
        count_of_web_activities=(F.count_if(action == "web"), F.sum),
        count_of_total_activities=(F.count(F.lit(1)), F.sum),
        count_of_cart_activities=(F.count_if(action.startswith("cart")), F.sum),
        count_of_purchase_activities=(F.count_if(is_purchase), F.sum),
        _first=(F.min(ts), F.min), _last=(F.max(ts), F.max),
        _first_purchase=(F.min(F.when(is_purchase, ts)), F.min))


def _with_durations(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "session", "user_id", "count_of_web_activities", "count_of_total_activities",
        "count_of_cart_activities", "count_of_purchase_activities",
        duration_text(F.col("_first"), F.col("_first_purchase")).alias("time_to_purchase"),
        duration_text(F.col("_first"), F.col("_last")).alias("total_session_time"))


def summarize_sessions(sessionized: DataFrame) -> DataFrame:
    """One row per session: activity counts, time to first purchase, total time as text.

    Every aggregate is algebraic, so a very long session (crawler traffic) is
    combined map-side before the shuffle.
    """
    aggregates = [measure.over_events.alias(name) for name, measure in _activity_measures().items()]
    return _with_durations(sessionized.groupBy("session", "user_id").agg(*aggregates))


def abandoned_carts(timeline: DataFrame) -> DataFrame:
    """Sessions with at least one ``cart_add`` and no purchase."""
    action = F.col("user_action")
    sessions = whole_sessions(timeline, session_measures(
        session_start=(F.min("timestamp"), F.min),
        cart_adds=(F.count_if(action == "cart_add"), F.sum),
        cart_removes=(F.count_if(action == "cart_remove"), F.sum),
        _purchases=(F.count_if(action == "purchase"), F.sum)), number_globally=True)
    return sessions.filter((F.col("cart_adds") > 0) & (F.col("_purchases") == 0)) \
        .select("session", "user_id", "session_start", "cart_adds", "cart_removes")


def user_profiles(sessionized: DataFrame) -> DataFrame:
    """One row per user: first/last activity, events, distinct events, sessions, purchases.

    Distinct counts are taken in two steps, per (user, event) then per user,
    so a user with a large share of events is combined map-side.
    """
    per_event = sessionized.groupBy("user_id", "event_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"), F.max("session_seq").alias("_seq"),
        F.max(F.when(F.col("user_action") == "purchase", 1).otherwise(0)).alias("_purchase"))
    return per_event.groupBy("user_id").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"),
        F.sum("_rows").cast("long").alias("events"),
        F.count("event_id").alias("distinct_events"),
        F.max("_seq").cast("long").alias("sessions"),
        F.sum("_purchase").cast("long").alias("purchases"))


def daily_funnel(timeline: DataFrame) -> DataFrame:
    """Per UTC day: events, distinct users, those who browsed, added to a cart and bought, and distinct purchases.

    Each event counts for its user and a purchase also for its event id.  One
    row per day and user or purchase is left of them before the last count, so
    that the timeline is read once.  Events without a readable time have no
    day and are left out.
    """
    action = F.col("user_action")
    user = F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("key"))
    purchase = F.when(action == "purchase", F.struct(F.lit(False).alias("is_user"), F.col("event_id").alias("key")))
    counted = timeline.filter("timestamp IS NOT NULL").select(
        F.to_date("timestamp").alias("day"), "user_action", F.explode(F.array_compact(F.array(user, purchase))).alias("of"))
    each = counted.groupBy("day", "of.is_user", "of.key").agg(
        F.count(F.lit(1)).alias("_events"), F.max(action == "web").alias("_web"), F.max(action == "cart_add").alias("_cart"),
        F.max(action == "purchase").alias("_purchase"))
    is_user = F.col("is_user")
    return each.groupBy("day").agg(
        F.sum(F.when(is_user, F.col("_events"))).alias("events"),
        F.count_if(is_user & F.col("key").isNotNull()).alias("users"),
        F.count_if(is_user & F.col("_web")).alias("web_users"), F.count_if(is_user & F.col("_cart")).alias("cart_users"),
        F.count_if(is_user & F.col("_purchase")).alias("purchase_users"), F.count_if(~is_user).alias("purchases"))


def session_funnel(timeline: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, and how many browsed, added to a cart and bought.

    Each session is reduced to its start and three flags first, then counted per day; ``cart_to_purchase``
    is the share of cart sessions that also hold a purchase.
    """
    action = F.col("user_action")
    flags = whole_sessions(timeline, session_measures(
        _start=(F.min("timestamp"), F.min),
        _web=(F.max(action == "web"), F.max), _cart=(F.max(action == "cart_add"), F.max),
        _purchase=(F.max(action == "purchase"), F.max)))
    daily = flags.groupBy(F.to_date("_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("_web").alias("browsing_sessions"),
        F.count_if("_cart").alias("cart_sessions"), F.count_if("_purchase").alias("purchase_sessions"),
        F.count_if(F.col("_cart") & F.col("_purchase")).alias("_cart_and_purchase"))
    return daily.select("day", "sessions", "browsing_sessions", "cart_sessions", "purchase_sessions",
                        (F.col("_cart_and_purchase") / F.nullif(F.col("cart_sessions"), F.lit(0)))
                        .alias("cart_to_purchase"))


def approx_daily_users(timeline: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (mergeable, map-side)."""
    return timeline.groupBy(F.to_date("timestamp").alias("day")) \
        .agg(F.approx_count_distinct("user_id", relative_sd).alias("approx_users"))


def session_length_quantiles(timeline: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC day of session start: session count and approximate p50/p95 of length in seconds.

    Sessions are identified by ``(user_id, session_seq)``, so no global
    session numbering is needed.
    """
    sessions = whole_sessions(timeline, session_measures(_start=(F.min("timestamp"), F.min),
                                                         _end=(F.max("timestamp"), F.max)))
    lengths = sessions.select(
        F.to_date("_start").alias("day"),
        (F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_end")) / F.lit(1e6)).alias("_len"))
    q = lengths.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("_len", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("day", "sessions", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Event ids on two or more valid lines, with line and file counts and message equality."""
    valid = parse_log_lines_flagged(lines, valid_only=True)
    agg = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("log_file").alias("file_count"),
        (F.min("message") == F.max("message")).alias("same_message"))
    return agg.filter(F.col("line_count") >= 2)


def late_lines(lines: DataFrame) -> DataFrame:
    """Valid lines older than the newest event already written by earlier files of the same host and stream.

    The latest time per (host, stream, file time) is a small table; a running
    maximum over it (earlier file times only) gives ``prior_max``.
    """
    parsed = parse_log_lines_flagged(lines, extra_cols=("modified_at",), valid_only=True)
    timeline = timeline_from_parsed(parsed, extra_cols=("modified_at",)) \
        .withColumn("_host", host_of(F.col("log_file"))).withColumn("_stream", stream_of(F.col("log_file")))
    keys = ["_host", "_stream"]
    newest = timeline.groupBy(*keys, "modified_at").agg(F.max("timestamp").alias("_newest"))
    earlier = Window.partitionBy(*keys).orderBy("modified_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = newest.select(*keys, "modified_at", F.max("_newest").over(earlier).alias("prior_max"))
    joined = timeline.join(prior, [*keys, "modified_at"])
    return joined.filter(F.col("timestamp") < F.col("prior_max")).select(
        "log_file", "line_no", "event_id", "user_id", "timestamp", "prior_max",
        whole_seconds(F.col("timestamp"), F.col("prior_max")).alias("delay_seconds"))


def daily_purchase_revenue(lines: DataFrame) -> DataFrame:
    """Per UTC day and currency: distinct purchases, buyers and revenue, each event once.

    Repeats of an event are collapsed to the copy on the smallest
    ``(log_file, line_no)`` before the daily aggregate.
    """
    parsed = parse_log_lines_flagged(lines.filter(stream_of(F.col("log_file")) == "purchase"), valid_only=True)
    copy = F.struct(utc_instant(F.col("timestamp")).alias("ts"), "user_id", "currency", "total_amount")
    once = parsed.groupBy("event_id").agg(F.min_by(copy, F.struct("log_file", "line_no")).alias("e")) \
        .select("event_id", "e.*")
    return once.groupBy(F.to_date("ts").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
        F.sum("total_amount").alias("revenue"))


def append_event_batches(lines: DataFrame, history_path: str) -> None:
    """Normalize lines and append them to the history, in one partition for each day of the files' times.

    Rows are only ever added.  A line that the history already holds is not
    added again, so a batch may be replayed, or come in several runs.  Only
    the days of the given lines are looked up.  Repeated events on different
    lines stay repeated.
    """
    parsed = parse_log_lines_flagged(lines, extra_cols=("modified_at",), valid_only=True)
    day = F.to_date("batch_time").alias("_day")
    events = timeline_from_parsed(parsed, extra_cols=("modified_at",)).withColumnRenamed("modified_at", "batch_time") \
        .select("*", day)
    days = [row[0] for row in lines.select(F.to_date("modified_at")).distinct().collect()]
    held = read_or_empty(lines.sparkSession, history_path, HISTORY_SCHEMA).where(F.col("_day").isin(days)) \
        .select("_day", "batch_time", "log_file", "line_no")
    events.join(held, ["_day", "batch_time", "log_file", "line_no"], "left_anti") \
        .write.mode("append").partitionBy("_day").parquet(history_path)


def merge_event_batches(spark: SparkSession, history_path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files that small batches left in the history, day by day; replays still add nothing.

    Returns the days that were rewritten.  No batch may be appended meanwhile.
    """
    return merge_small_files(spark, history_path, HISTORY_SCHEMA, "_day", file_bytes)


def read_event_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The event history, typed and empty before the first batch."""
    try:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        history = spark.createDataFrame([], HISTORY_SCHEMA)
    return history.select(*HISTORY_COLUMNS)


def export_sessions(history: DataFrame, events_table: JdbcTarget | str, sessions_table: JdbcTarget | str,
                    root: str) -> DataFrame:
    """Sessionize the history and replace the sessionized-events and sessions tables; return the latter.

    Both tables are replaced whole (empty, typed tables when nothing is
    valid); the sessions are aggregated from the written events table.
    """
    spark = history.sparkSession
    replace_table(sessionize_timeline(history.select(*TIMELINE_COLUMNS)), events_table,
                  f"{root}/events" if isinstance(events_table, str) else None)
    replace_table(summarize_sessions(read_table_at(spark, events_table)), sessions_table,
                  f"{root}/sessions" if isinstance(sessions_table, str) else None)
    return read_table_at(spark, sessions_table)


# ------------------------------------------------------------------ job functions

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def scan_streams(spark: SparkSession, folder: str) -> DataFrame:
    return scan_log_streams(_lines(spark, folder))


def modified_after(spark: SparkSession, folder: str, cutoff: str = "2025-03-10 00:00:00") -> DataFrame:
    return lines_modified_after(_lines(spark, folder), dt.datetime.fromisoformat(cutoff))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log_lines(_lines(spark, folder))


def _timeline(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_lines(_lines(spark, folder))


def _sessionized(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize_timeline(_timeline(spark, folder))


def quarantined_lines(spark: SparkSession, folder: str,
                      table: JdbcTarget | str = "quarantined_log_lines") -> DataFrame:
    """Lines that do not match their stream's format, kept in a table of their own."""
    return stored_table(quarantine_lines(_lines(spark, folder)), table)


def event_timeline(spark: SparkSession, folder: str, table: JdbcTarget | str = "event_timeline") -> DataFrame:
    """The events of all streams in one timeline table."""
    return stored_table(_timeline(spark, folder), table)


def sessionized_events(spark: SparkSession, folder: str,
                       table: JdbcTarget | str = "sessionized_timeline") -> DataFrame:
    """The timeline split into sessions, kept as a table."""
    return stored_table(_sessionized(spark, folder), table)


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts and durations of every session."""
    return _with_durations(whole_sessions(_timeline(spark, folder), _activity_measures(), number_globally=True))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return abandoned_carts(_timeline(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    timeline = _timeline(spark, folder)
    seq_only = sessionize(timeline, tiebreak_cols=("log_file", "line_no"), number_globally=False)
    return user_profiles(seq_only)


def daily_activity_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return daily_funnel(_timeline(spark, folder))


def approx_daily_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_users(_timeline(spark, folder))


def approx_session_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return session_length_quantiles(_timeline(spark, folder))


def duplicate_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_lines(_lines(spark, folder))


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return late_lines(_lines(spark, folder))


def purchase_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_purchase_revenue(_lines(spark, folder))


def append_event_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Append every file-time batch of the log lines to the history, merge its small files, and return the history."""
    path = history_path or scratch_path(spark, "event_history")
    append_event_batches(_lines(spark, folder), path)
    merge_event_batches(spark, path)
    return read_event_history(spark, path)


def session_warehouse_export(spark: SparkSession, folder: str, root: str | None = None,
                             events_table: JdbcTarget | str = "sessionized_events",
                             sessions_table: JdbcTarget | str = "aggregated_sessions") -> DataFrame:
    """The clickstream job end to end: parse, keep the history, sessionize, aggregate, replace both tables."""
    root = root or scratch_path(spark, "session_warehouse")
    append_event_batches(_lines(spark, folder), f"{root}/history")
    return export_sessions(read_event_history(spark, f"{root}/history"), events_table, sessions_table, root)


def session_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Daily session funnel: browsing, cart and purchase sessions and the cart-to-purchase share."""
    return session_funnel(_timeline(spark, folder))
