"""Sessions kept current while log files stream in; late events revise them.

Each micro-batch's valid lines are normalized and added to the event
history.  Sessions are kept as pieces, one for each part of a session within
an hour (:func:`tablepipes.operators.sessions.session_pieces`).  An event can
only change the pieces of its own user and hour, so only the hours that a
batch touches are read again from the history, and no event is dropped for
lateness.  The sessions of the batch's users are then merged from all of
their pieces, which are far fewer than their events.

Layout.  The history is partitioned by (day, batch) and sorted by time, so
that reading an hour skips most of a day.  Pieces are partitioned by batch; of
an hour's pieces those of the latest batch count.  The sessions table is
partitioned by hash buckets of users, and a batch replaces the buckets of its
users.  Everything a batch writes replaces what an earlier try of it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.operators.sessions import merge_pieces, session_pieces, time_bucket
from tablepipes.plans.clickstream import SESSION_GAP_MINUTES, normalize_lines, session_measures
from tablepipes.session import cut_lineage
from tablepipes.sinks.writers import overwrite_partitions
from tablepipes.streaming.runner import run_until_caught_up
from tablepipes.tables import read_or_empty

DEFAULT_BUCKETS = 64
HISTORY_SCHEMA = ("log_file string, line_no bigint, timestamp timestamp_ntz, event_id string, user_id string, "
                  "user_action string, _hour timestamp_ntz, _day date, _batch bigint")
SESSION_COLUMNS = ["user_id", "session_seq", "session_start", "session_end", "event_count", "has_purchase"]
MEASURES_SCHEMA = "session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, has_purchase boolean"
PIECES_SCHEMA = ("user_id string, _bucket timestamp_ntz, _inside_seq bigint, _first_ts timestamp_ntz, "
                 f"_last_ts timestamp_ntz, _first_action string, {MEASURES_SCHEMA}, _batch bigint")
SESSIONS_SCHEMA = f"user_id string, session_seq bigint, {MEASURES_SCHEMA}, _users int"


def _measures():
    return session_measures(
        session_start=(F.min("timestamp"), F.min), session_end=(F.max("timestamp"), F.max),
        event_count=(F.count(F.lit(1)), F.sum), has_purchase=(F.max(F.col("user_action") == "purchase"), F.max))


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def user_bucket(user: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


def latest_pieces(pieces: DataFrame) -> DataFrame:
    """Of each user's hour only the pieces that its latest batch wrote."""
    hour = Window.partitionBy("user_id", "_bucket")
    return pieces.withColumn("_latest", F.max("_batch").over(hour)).filter("_batch = _latest").drop("_latest")


def resessionize_batch(lines: DataFrame, batch_id: int, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Add one batch of log lines to the history and revise the sessions of its users."""
    spark = lines.sparkSession
    history_path, pieces_path, sessions_path = f"{root}/history", f"{root}/pieces", f"{root}/sessions"
    hour = time_bucket(F.col("timestamp")).cast("timestamp_ntz")
    events = normalize_lines(lines).withColumns({"_hour": hour, "_day": hour.cast("date"), "_batch": F.lit(batch_id).cast("long")})
    overwrite_partitions(events.select(*_columns(HISTORY_SCHEMA)).repartition("_day").sortWithinPartitions("_day", "timestamp"),
                         history_path, ["_day", "_batch"])

    history = read_or_empty(spark, history_path, HISTORY_SCHEMA).filter(F.col("_batch") <= batch_id)
    touched = cut_lineage(history.filter(F.col("_batch") == batch_id).select("user_id", "_hour", "_day").distinct())
    hours = [row[0] for row in touched.select("_hour").distinct().collect()]
    if not hours:
        return
    wanted = ", ".join(f"TIMESTAMP_NTZ '{hour}'" for hour in hours)
    days = ", ".join(f"DATE '{day}'" for day in {hour.date() for hour in hours})
    again = history.filter(f"_day IN ({days}) AND _hour IN ({wanted})") \
        .join(touched.select("user_id", "_hour"), ["user_id", "_hour"], "left_semi")
    pieces = session_pieces(again, _measures(), tiebreak_cols=("log_file", "line_no"), gap_minutes=SESSION_GAP_MINUTES)
    pieces = pieces.withColumns({"_bucket": F.col("_bucket").cast("timestamp_ntz"), "_batch": F.lit(batch_id).cast("long")})
    overwrite_partitions(pieces.select(*_columns(PIECES_SCHEMA)).coalesce(buckets), pieces_path, ["_batch"])

    users = touched.select("user_id").distinct()
    known = read_or_empty(spark, pieces_path, PIECES_SCHEMA).filter(F.col("_batch") <= batch_id)
    revised = merge_pieces(latest_pieces(known.join(users, "user_id", "left_semi")), _measures(), gap_minutes=SESSION_GAP_MINUTES) \
        .withColumn("_users", user_bucket(F.col("user_id"), buckets))
    groups = [row[0] for row in users.select(user_bucket(F.col("user_id"), buckets)).distinct().collect()]
    kept = read_or_empty(spark, sessions_path, SESSIONS_SCHEMA).filter(F.col("_users").isin(groups)) \
        .join(users, "user_id", "left_anti")
    rebuilt = cut_lineage(kept.unionByName(revised))
    overwrite_partitions(rebuilt.select(*_columns(SESSIONS_SCHEMA)).repartition("_users"), sessions_path, ["_users"])


def run_resessionize(line_stream: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Process the log files available now; history, pieces, sessions and checkpoint live under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        resessionize_batch(batch, batch_id, root, buckets)

    run_until_caught_up(line_stream, handle, f"{root}/checkpoint")


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/sessions", SESSIONS_SCHEMA).select(*SESSION_COLUMNS)
