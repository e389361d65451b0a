"""Rotated activity logs: selecting streams, cut-off reads and line parsing.

Log lines arrive as ``(log_file, line_no, modified_at, message)`` rows, either
from a landed table or from raw files read by :func:`read_log_files`.  The
stream of a line is decided by the last path segment of its file.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import ntz_literal, utc_wall_time

from tablepipes.functions.log_patterns import (
    FIELD_TYPES,
    LINE_FORMATS,
    RENAMES,
    STREAM_FILE_PREFIXES,
    compile_format,
)

# Fields are joined by a control character and a letter.  Where a line itself holds that
# character, it is written with another letter, so no field can be cut by it.
_CONTROL = "\u0001"
_SEPARATOR, _WRITTEN = f"{_CONTROL}s", f"{_CONTROL}w"

PARSED_COLUMNS = ["log_file", "line_no", "stream", "message", "timestamp", "event_id", "event_type",
                  "user_id", "path", "referrer", "user_agent", "cart_id", "cart_action", "product_id",
                  "quantity", "price", "order_id", "total_amount", "currency", "payment_method"]


def stream_of(log_file: Column) -> Column:
    """``web``, ``cart`` or ``purchase`` from the file's last path segment, else null."""
    name = F.substring_index(log_file, "/", -1)
    expr = None
    for stream, prefix in STREAM_FILE_PREFIXES.items():
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(stream)) if expr is None else expr.when(cond, F.lit(stream))
    return expr


def host_of(log_file: Column) -> Column:
    """The part of the file path before the first ``/``."""
    return F.substring_index(log_file, "/", 1)


def scan_log_streams(lines: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of the three streams, tagged with its stream; other files dropped."""
    tagged = lines.select(stream_of(F.col("log_file")).alias("stream"), "log_file", "line_no", "message",
                          *extra_cols)
    return tagged.filter(F.col("stream").isNotNull())


def lines_modified_after(lines: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Lines of files whose modification time is strictly after ``cutoff`` (pushed to the scan)."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    return lines.filter(F.col("modified_at") > ntz_literal(cutoff)) \
        .select("log_file", "line_no", "modified_at", "message")


def read_log_files(spark: SparkSession, root: str, glob: str = "*activity.log*",
                   modified_after: str | None = None) -> DataFrame:
    """Read raw rotated log files below ``root`` as ``log_lines`` rows with exact line numbers.

    Files are read in splits, so a large file is spread over many tasks.
    Within one scan task rows keep file order and the scan's monotonically
    increasing ids are consecutive, so a line's position inside its split is
    its id minus the split's smallest id; the lines of earlier splits of the
    same file come from a small per-split count table.  Only ``\\n`` ends a
    line (a carriage return stays in the message).  Files are selected by
    ``glob`` and optionally by modification time.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True)
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    root_prefix = root.rstrip("/") + "/"
    rows = reader.text(root).select(
        F.regexp_replace(F.col("_metadata.file_path"), "^(file:)?" + re.escape(root_prefix.removeprefix("file:")),
                         "").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        utc_wall_time(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("message"))
    splits = rows.groupBy("log_file", "_split").agg(F.min("_id").alias("_first_id"),
                                                    F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("log_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("log_file", "_split", "_first_id",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(offsets, ["log_file", "_split"])
    line_no = F.col("_before") + F.col("_id") - F.col("_first_id") + 1
    return numbered.select("log_file", line_no.cast("long").alias("line_no"), "modified_at", "message")


def parse_log_lines_flagged(lines: DataFrame, extra_cols: tuple[str, ...] = (),
                            valid_only: bool = False) -> DataFrame:
    """Extract the fields of each stream's line format into typed, renamed columns.

    Each line goes through one ``regexp_replace`` with its stream's anchored
    pattern, which rewrites a matching line to its fields joined by a
    separator character and leaves any other line unchanged.  A line is
    therefore valid exactly when the result holds the separator (every format
    captures at least two fields).  The rewrite sits in its own
    projection so it is evaluated once per line.  A line that does not match
    keeps its row with every field null; ``timestamp`` stays the written text.

    With ``valid_only`` the lines are first filtered with one match test and
    only the valid ones are rewritten.  Use it instead of filtering on
    ``is_valid`` afterwards: a later filter is pushed below the rewrite with
    the rewrite copied into it, which evaluates the pattern twice.
    """
    compiled = {s: compile_format(t) for s, t in LINE_FORMATS.items()}
    stream = F.col("stream")
    message = F.col("message")

    rewritten = None
    matches = None
    for s, c in compiled.items():
        replacement = _SEPARATOR.join(f"${i + 1}" for i in range(len(c.fields)))
        rewrite = F.regexp_replace(F.replace(message, F.lit(_CONTROL), F.lit(_WRITTEN)), c.regex, replacement)
        match = F.coalesce(message.rlike(c.regex), F.lit(False))
        rewritten = F.when(stream == s, rewrite) if rewritten is None else rewritten.when(stream == s, rewrite)
        matches = F.when(stream == s, match) if matches is None else matches.when(stream == s, match)

    base = ["log_file", "line_no", "stream", "message", *extra_cols]
    scanned = scan_log_streams(lines, extra_cols)
    if valid_only:
        scanned = scanned.filter(matches)
    rewritten_lines = scanned.select(*base, rewritten.alias("_rewritten"))
    holds_separator = F.instr(F.col("_rewritten"), _SEPARATOR) > 0
    valid = F.lit(True) if valid_only else holds_separator
    flagged = rewritten_lines.select(*base, "_rewritten", valid.alias("_valid"))
    staged = flagged.select(*base, "_valid",
                            F.when(F.col("_valid"), F.split(F.col("_rewritten"), _SEPARATOR)).alias("_parts"))

    out_cols = []
    for out_name in PARSED_COLUMNS[4:]:
        expr = None
        for s, c in compiled.items():
            raw = {RENAMES.get(f, f): i for i, f in enumerate(c.fields)}
            if out_name in raw:
                value = F.replace(F.col("_parts").getItem(raw[out_name]), F.lit(_WRITTEN), F.lit(_CONTROL))
                expr = F.when(stream == s, value) if expr is None else expr.when(stream == s, value)
        typed = expr if expr is not None else F.lit(None)
        if out_name in FIELD_TYPES:
            typed = typed.try_cast(FIELD_TYPES[out_name])
        else:
            typed = typed.cast("string")
        out_cols.append(typed.alias(out_name))
    return staged.select("log_file", "line_no", "stream", "message", *out_cols,
                         F.col("_valid").alias("is_valid"), *extra_cols)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """The parsed lines without the validity flag (see :func:`parse_log_lines_flagged`)."""
    return parse_log_lines_flagged(lines).drop("is_valid")
