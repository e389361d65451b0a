"""Reading only new log files on every run.

The stream checkpoint records which files earlier runs took, so each run
emits the lines of files no run has taken, and a restart neither loses nor
repeats a file.  Every micro-batch is one run: its lines replace the output
partition of its run number, so a replayed batch is written once.  A run
with no new file reads as zero rows with the full schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.sources.log_files import scan_log_streams
from tablepipes.sinks.writers import overwrite_partitions
from tablepipes.streaming.runner import run_until_caught_up
from tablepipes.tables import read_or_empty

INGESTED_SCHEMA = ("stream string, log_file string, line_no bigint, modified_at timestamp_ntz, message string, "
                   "run_no bigint")
INGESTED_COLUMNS = ["stream", "log_file", "line_no", "modified_at", "message", "run_no"]


def emit_batch(lines: DataFrame, run_no: int, out_path: str) -> None:
    """Lines of the three streams in ``lines``, tagged with ``run_no``, written to their run's partition."""
    tagged = scan_log_streams(lines, extra_cols=("modified_at",)) \
        .withColumn("run_no", F.lit(run_no).cast("long"))
    overwrite_partitions(tagged.select(*INGESTED_COLUMNS), out_path, ["run_no"])


def run_log_ingest(line_stream: DataFrame, root: str) -> DataFrame:
    """Take every log file not taken before and return the lines this call emitted.

    Output and checkpoint live under ``root``.  When no file is new the
    result has zero rows and the full schema.
    """
    spark = line_stream.sparkSession
    taken: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        emit_batch(batch, batch_id + 1, f"{root}/lines")
        taken.append(batch_id + 1)

    run_until_caught_up(line_stream, handle, f"{root}/checkpoint")
    lines = ingested_lines(spark, root)
    return lines.filter(F.col("run_no").isin(taken)) if taken else lines.filter(F.lit(False))


def ingested_lines(spark: SparkSession, root: str, run_no: int | None = None) -> DataFrame:
    """Every emitted line, or those of one run (typed and empty when that run took nothing)."""
    lines = read_or_empty(spark, f"{root}/lines", INGESTED_SCHEMA).select(*INGESTED_COLUMNS)
    return lines if run_no is None else lines.filter(F.col("run_no") == run_no)
