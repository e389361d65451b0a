"""Training examples from conversations: one for each reply, with all turns before it as context.

Turns are formatted first.  Then every reply is written out as an example of
its own: the conversation's text up to the end of that reply, of which only the
reply is trained.  Contexts repeat, so the examples of a conversation grow with
the square of its turns.  They are made one after another where the turns are
read, and never held or moved together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: Characters of examples returned at once.
BATCH_CHARS = 1_000_000

EXAMPLES = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                      ("loss_begin", pa.int64()), ("loss_end", pa.int64())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gets a backslash, and ``<\\|`` one more."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn of a conversation, with its formatted text and the example that it ends, if any.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Result:
    ``conv_id``, ``nth`` (from 0, by turn, then role and text), ``formatted``,
    ``begin`` (its place in the conversation's formatted text) and, for a
    reply, ``example`` (from 0) and the bounds ``loss_begin`` and ``loss_end``
    of its text there.  An example is the conversation's text up to the end of
    that row.  Null roles and texts count as empty; line breaks in a role
    become spaces; repeated rows are turns of their own.  Other columns are
    ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    role = F.regexp_replace(escaped(F.col("role")), r"[\r\n]", " ")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    reply = F.col("role").eqNullSafe(TRAINED_ROLE)
    begin = F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0))
    return turns.select("conv_id", "turn", "role", "text", F.length(head).alias("head"), F.length(escaped(F.col("text")))
                        .alias("size"), F.concat(head, escaped(F.col("text")), F.lit(END + "\n")).alias("formatted")) \
        .select("conv_id", (F.row_number().over(order) - 1).alias("nth"), "formatted", begin.alias("begin"),
                F.when(reply, F.count(F.when(reply, 1)).over(before)).alias("example"),
                F.when(reply, begin + F.col("head")).alias("loss_begin"),
                F.when(reply, begin + F.col("head") + F.col("size")).alias("loss_end"))


def _rows(batches: Iterable[pa.RecordBatch], at_once: int) -> Iterator[tuple]:
    return (row for columns in in_slices(batches, at_once) for row in zip(*columns))


def example_texts(formatted: DataFrame, unanswered: bool = False) -> DataFrame:
    """Each example written out in full: ``conv_id, example, text, loss_begin, loss_end``.

    ``formatted`` is the result of :func:`format_turns`.  A conversation's
    examples follow each other in one partition.  With ``unanswered``, one that
    does not end with a reply has its whole text as a last row, which trains
    nothing: its other columns are null.
    """
    def written(turns: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(turns, itemgetter(0)):
            text = ""
            for _, formatted_turn, example, loss_begin, loss_end in conversation:
                text += formatted_turn
                if example is not None:
                    yield conv_id, example, text, loss_begin, loss_end
            if unanswered and example is None:
                yield conv_id, None, text, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in written(_rows(batches, 1000)):
            rows.append(row)
            chars += len(row[2])
            if chars >= BATCH_CHARS:
                yield to_batch(rows, EXAMPLES)
                rows, chars = [], 0
        if rows:
            yield to_batch(rows, EXAMPLES)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "nth") \
        .select("conv_id", "formatted", "example", "loss_begin", "loss_end") \
        .mapInArrow(run, "conv_id long, example long, text string, loss_begin long, loss_end long")


def turns_of(text: str) -> list[list[str]]:
    """Role and text of each turn of a formatted text."""
    turns = text[len(START): -len(END) - 1].split(f"{END}\n{START}")
    return [[unescaped(part) for part in turn.split("\n", 1)] for turn in turns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, examples in groupby(_rows(batches, 10), itemgetter(0)):
        loss, loss_chars = hashlib.sha256(), 0
        for _, _, text, loss_begin, loss_end in examples:
            if loss_begin is not None:
                trained = unescaped(text[loss_begin:loss_end])
                loss.update(trained.encode())
                loss_chars += len(trained)
        turns = turns_of(text)  # the last row holds the whole conversation
        said = hashlib.sha256("".join(f"{role}\n{words}\n" for role, words in turns).encode())
        yield to_batch([(conv_id, len(turns), said.hexdigest(), loss_chars, loss.hexdigest(), len(text))], DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation says and teaches, read back from its written examples.

    ``turns_sha256`` covers role and text of all turns, each followed by a
    line feed; ``loss_sha256`` and ``loss_chars`` cover the trained text of
    each example; ``formatted_chars`` is the length of the whole conversation.
    """
    return example_texts(formatted, unanswered=True) \
        .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long")
