"""Exact duplicates by content-defined chunks.

A text is cut where its own characters say so, each chunk gets a short
identifier, and two texts are equal exactly when their identifier lists
(recipes) are.  Chunks travel once, to prove that no two different chunks
share an identifier; from then on only recipes move, whatever the length of
the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.selection import without_documents
from tablepipes.session import cut_lineage
from tablepipes.tables import read_table

#: Characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED = " \t\n\x0b\x0c\r"

#: A chunk has 512 to 4096 characters and ends after two characters of this class; without such a pair it is cut at 4096.
CUT_AFTER = "[aeiouAEIOUà-ÿ]"
CHUNKS = f"(?s).{{512,4096}}?(?<={CUT_AFTER}{{2}})|.{{1,4096}}"

#: Identifiers from the shortest up.  The last is the chunk itself, which cannot collide.
IDENTIFIERS: tuple[Callable[[Column], Column], ...] = (
    lambda chunk: F.xxhash64(chunk),
    lambda chunk: F.sha2(chunk, 256),
    lambda chunk: chunk,
)


def comparable_text(text: Column) -> Column:
    """The text without the ignored characters; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(comparable_text(text), F.lit(CHUNKS), F.lit(0))


def verified_identifier(docs: DataFrame, text_col: str,
                        identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS) -> Callable[[Column], Column]:
    """The first identifier under which no two different chunks of ``docs`` look the same."""
    distinct = docs.select(F.explode(_chunks(F.col(text_col))).alias("chunk")).distinct()
    for identify in identifiers[:-1]:
        shared = distinct.groupBy(identify(F.col("chunk")).alias("id")).count().where("count > 1")
        if shared.isEmpty():
            return identify
    return identifiers[-1]


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS) -> DataFrame:
    """One row per row of ``docs``: the document that stands for its text.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    of the compared text.  Of equal texts the longest original stays, then
    the smallest id.  Null and blank texts are equal to each other.  A row
    without an id stays only if no row of its group has one; rows that repeat
    an id are counted and judged by that id.  Other columns are ignored.
    """
    identify = verified_identifier(docs, text_col, identifiers)
    text = F.col(text_col)
    recipes = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.sha2(comparable_text(text), 256).alias("text_sha256"),
        F.transform(_chunks(text), identify).alias("recipe"))
    best = F.min(F.struct(F.col("id").isNull(), -F.col("chars"), F.col("id")))
    # Only texts that occur more than once need a partner.  They are written out so that the
    # join below shuffles both sides, which lets Spark split the rows of a very common text.
    groups = cut_lineage(recipes.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("copies"))
                         .where("copies > 1")
                         .select("recipe", F.col("best.id").alias("best_id"), "copies"))
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best_id"))
    return recipes.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of every group of equal texts; columns unchanged."""
    found = find_exact_duplicates(docs, id_col, text_col)
    return without_documents(docs, found.where(~F.col("kept")).select(id_col), id_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each document of the corpus."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
