"""Reports on what visitors do across sessions: returning users, related products, pages that lead to purchases.

All of them start from the event timeline of the activity logs.  One crawler
user may hold a large share of the events, in sessions that last for days, so
windows over events are cut by hour; what crosses an hour travels in one
summary row per hour of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import micros_since_epoch
from tablepipes.operators.dedupe import keep_first
from tablepipes.operators.sessions import sessionize
from tablepipes.plans.clickstream import normalize_lines, timeline_from_parsed
from tablepipes.session import cut_lineage
from tablepipes.sources.log_files import parse_log_lines_flagged
from tablepipes.tables import read_table

SESSION = ["user_id", "session_seq"]
RECOMMENDATIONS = 5


def retention(timeline: DataFrame) -> DataFrame:
    """Per day of first visit and number of days since: users of that first day, and those active again.

    Events without a readable time are left out.  A user's days are collected
    in one aggregation, so they are bounded by the days the logs span.
    """
    users = timeline.groupBy("user_id").agg(F.collect_set(F.to_date("timestamp")).alias("_days"))
    visits = users.select(F.array_min("_days").alias("cohort_day"), F.explode("_days").alias("_day"))
    active = visits.groupBy("cohort_day", F.datediff("_day", "cohort_day").alias("day_number")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    # Everybody is active on their first day.
    cohort = F.first("active_users").over(Window.partitionBy("cohort_day").orderBy("day_number"))
    return active.select("cohort_day", "day_number", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("retention"))


def sessions_with_fields(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The sessionized timeline of log lines, with further parsed fields; sessions are numbered per user."""
    parsed = parse_log_lines_flagged(lines, valid_only=True)
    return sessionize(timeline_from_parsed(parsed, extra_cols=fields), tiebreak_cols=("log_file", "line_no"),
                      number_globally=False)


def products_added_together(events: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """For each product, the ``k`` products that share most sessions with it; ties go to the smaller id.

    ``events`` are sessionized events with ``product_id``.  A session counts
    once for a pair of products, however often they were added.  The pairs of
    a session are counted in the task that builds them.
    """
    added = cut_lineage(events.filter((F.col("user_action") == "cart_add") & F.col("product_id").isNotNull())
                        .select(*SESSION, "product_id").distinct())
    other = added.withColumnRenamed("product_id", "recommended_product_id")
    together = added.join(other, SESSION).filter("product_id <> recommended_product_id") \
        .groupBy("product_id", "recommended_product_id").agg(F.count(F.lit(1)).alias("sessions_together"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "recommended_product_id")
    best = together.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    holding = added.groupBy("product_id").agg(F.count(F.lit(1)).alias("_sessions"))
    return best.join(holding, "product_id").select(
        "product_id", "rank", "recommended_product_id", "sessions_together",
        (F.col("sessions_together") / F.col("_sessions")).alias("share"))


def purchases_with_touches(events: DataFrame) -> DataFrame:
    """Each purchase once, with the first and the last page its session saw up to then.

    ``events`` are sessionized events with ``path``, ``currency`` and
    ``total_amount``.  Of pages seen at the same time, the one with the
    smaller event id counts.  Both pages are null for a purchase before any
    page, or without a readable time.
    """
    at, hour = micros_since_epoch(F.col("timestamp")), [*SESSION, "_hour"]
    seen = (F.col("user_action") == "web") & F.col("timestamp").isNotNull()
    page = F.substring_index("path", "?", 1).alias("page")
    touches = events.filter(F.col("user_action").isin("web", "purchase")) \
        .withColumns({"_hour": F.date_trunc("hour", "timestamp"),
                      "_early": F.when(seen, F.struct(at.alias("at"), "event_id", page)),
                      "_late": F.when(seen, F.struct((-at).alias("at"), "event_id", page))})
    hours = touches.groupBy(*hour).agg(F.min("_early").alias("_first"), F.min("_late").alias("_last"))
    session = Window.partitionBy(*SESSION)
    before = session.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*hour, F.min("_first").over(session).alias("_first"), F.min("_last").over(before).alias("_before"))
    # The range ends with all events of the same time.
    until_now = Window.partitionBy(*hour).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    purchases = touches.withColumn("_within", F.min("_late").over(until_now)) \
        .filter(F.col("user_action") == "purchase") \
        .select(*hour, "event_id", "log_file", "line_no", "currency", "total_amount", at.alias("_at"), "_within")
    found = keep_first(purchases, ["event_id"], ["log_file", "line_no"]).join(hours, hour, "left")
    return found.select(
        "event_id", "currency", "total_amount",
        F.when(F.col("_first.at") <= F.col("_at"), F.col("_first.page")).alias("first_page"),
        F.coalesce("_within", "_before")["page"].alias("last_page"))


def credit_pages(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per page and currency, credited to first and to last pages."""
    def credit(page: str, first: int) -> F.Column:
        return F.struct(F.col(page).alias("page"), F.lit(first).alias("_first"))

    credits = purchases.select("currency", "total_amount",
                               F.inline(F.array(credit("first_page", 1), credit("last_page", 0))))
    first, amount = F.col("_first") == 1, F.col("total_amount")
    return credits.groupBy("page", "currency").agg(
        F.count_if(first).alias("first_touch_purchases"),
        F.sum(F.when(first, amount).otherwise(0.0)).alias("first_touch_revenue"),
        F.count_if(~first).alias("last_touch_purchases"),
        F.sum(F.when(~first, amount).otherwise(0.0)).alias("last_touch_revenue"))


# ------------------------------------------------------------------ job functions

def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many users come back on each day after their first visit."""
    return retention(normalize_lines(read_table(spark, folder, "log_lines")))


def product_recommendations(spark: SparkSession, folder: str, k: int = RECOMMENDATIONS) -> DataFrame:
    """The products most often added to a cart in the same session as each product."""
    return products_added_together(sessions_with_fields(read_table(spark, folder, "log_lines"), ("product_id",)), k)


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue by the first and the last page the buyer saw in the session."""
    lines = read_table(spark, folder, "log_lines")
    return credit_pages(purchases_with_touches(sessions_with_fields(lines, ("path", "currency", "total_amount"))))
