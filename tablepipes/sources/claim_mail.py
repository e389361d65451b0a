"""Claim bordereaux mailed as CSV attachments.

Mails land one row per attachment with the attachment text in ``content``.
Files drift: columns go missing, new ones appear, order changes.  Parsing
therefore keys each field by its file's own header (a ``map<string,string>``
per data line), and conforming picks target columns by name.  Splitting and
unquoting run as JVM expressions.  An attachment is only split into lines in
the task that read it; the lines (each carrying its file's parsed header) are
then hash-spread before fields are parsed, so one very large attachment does
not leave its whole parse to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLAIM_FILE_PREFIX = "TPA_Claim_Data"
CLAIM_FILE_SUFFIX = ".csv"

# One field after its leading comma: a quoted field (doubled quotes inside)
# that ends at a comma or the end of the line, or else any run of non-commas.
# Matching ``',' + line`` left to right yields every field in one pass.
_FIELD = r',("(?:[^"]|"")*"(?=,|$)|[^,]*)'


def is_claim_attachment(name: Column) -> Column:
    return name.startswith(CLAIM_FILE_PREFIX) & name.endswith(CLAIM_FILE_SUFFIX)


def select_attachments(mails: DataFrame, as_of: dt.date, lookback_days: int = 200) -> DataFrame:
    """Claim CSV attachments of unread mails received in ``[as_of - lookback_days, as_of]`` (UTC dates)."""
    day = F.to_date("received_at")
    start = as_of - dt.timedelta(days=lookback_days)
    chosen = mails.filter(~F.col("seen") & (day >= F.lit(start)) & (day <= F.lit(as_of))
                          & is_claim_attachment(F.col("attachment_name")))
    return chosen.select("mail_id", "received_at", "attachment_name", "content")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def attachment_lines(content: Column) -> Column:
    """The lines of an attachment, its header first; a final line end makes no line."""
    return F.split(F.regexp_replace(content, r"\r?\n\z", ""), r"\r?\n", -1)


def header_names(content: Column) -> Column:
    """The column names in the first line of an attachment."""
    return _fields(attachment_lines(content)[0])


def parse_csv_attachments(attachments: DataFrame, keep: tuple[str, ...] = ("mail_id", "attachment_name")) -> DataFrame:
    """One row per data line: ``keep`` columns, ``row_no`` (1 = first line after the header), ``record``.

    Lines end in CR LF or LF; a final line end makes no row, and a quoted
    field may not span lines.  Fields are split on commas outside double
    quotes, quotes are removed and doubled quotes inside become one.  An
    empty field maps to the empty string.
    """
    staged = attachments.filter(F.col("content").isNotNull()) \
        .select(*keep, attachment_lines(F.col("content")).alias("_lines")) \
        .select(*keep, _fields(F.col("_lines")[0]).alias("_header"),
                F.posexplode(F.slice("_lines", 2, F.size("_lines") - 1)).alias("_pos", "_line"))
    spread = staged.repartition(*keep, "_pos")
    pairs = F.filter(F.arrays_zip(F.col("_header").alias("k"), _fields(F.col("_line")).alias("v")),
                     # The first column of a repeated header name wins.
                     lambda e, i: e["k"].isNotNull() & (F.array_position("_header", e["k"]) == i + 1))
    return spread.select(*keep, (F.col("_pos") + 1).cast("long").alias("row_no"),
                         F.map_from_entries(pairs).alias("record"))
