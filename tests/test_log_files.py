"""Raw log files read in splits keep exact line numbers."""

from __future__ import annotations

import datetime as dt
import os

from tablepipes.sources.log_files import read_log_files


def test_split_reads_number_lines_exactly(spark, tmp_path):
    root = tmp_path / "logs"
    expected = {}
    # Made-up log text: long and empty lines, a carriage return inside a line, no final line end.
    for host, name, count in [("edge-1", "web_activity.log.1", 3000), ("edge-1", "cart_activity.log", 5),
                              ("edge-2", "web_activity.log.2", 1)]:
        lines = [f"{name} line {i} " + "x" * (i % 97) for i in range(1, count + 1)]
        if count > 10:
            lines[10] = ""
            lines[20] = "with\rcarriage return"
        os.makedirs(root / host, exist_ok=True)
        (root / host / name).write_text("\n".join(lines) + ("\n" if count != 5 else ""), newline="")
        expected.update({(f"{host}/{name}", i + 1): text for i, text in enumerate(lines)})
    (root / "edge-1" / "notes.txt").write_text("not a log\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_log_files(spark, str(root))
        rows = df.collect()
        splits = spark.read.option("recursiveFileLookup", True).text(str(root)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.log_file, r.line_no): r.message for r in rows}
    assert got == expected
    assert len(rows) == len(expected)
    assert splits > 10
    stamps = {r.log_file: r.modified_at for r in rows}
    for log_file, stamp in stamps.items():
        utc = dt.datetime.fromtimestamp(os.path.getmtime(root / log_file), dt.timezone.utc).replace(tzinfo=None)
        assert abs((stamp - utc).total_seconds()) < 1, log_file
