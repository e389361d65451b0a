"""Monthly fetches over file:// URLs: copies land whole and failures are reported per month."""

from __future__ import annotations

import datetime as dt

from tablepipes.sources.downloads import fetch_monthly_files


def test_fetch_copies_present_months_and_reports_missing_ones(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for month in ("2025-01", "2025-03"):
        (source / f"trips_{month}.bin").write_bytes(f"made-up payload for {month}".encode() * 1000)
    dest = tmp_path / "dest"
    result = fetch_monthly_files(spark, f"file://{source}/trips_{{yyyy}}-{{mm}}.bin", dt.date(2025, 1, 15),
                                 dt.date(2025, 3, 2), str(dest))
    rows = {r.month: r for r in result.collect()}
    assert sorted(rows) == ["2025-01", "2025-02", "2025-03"]
    assert rows["2025-02"].error is not None and rows["2025-02"].path is None
    for month in ("2025-01", "2025-03"):
        assert rows[month].error is None
        copied = dest / f"{month}.parquet"
        assert copied.read_bytes() == (source / f"trips_{month}.bin").read_bytes()
        assert rows[month].bytes == copied.stat().st_size
    assert sorted(p.name for p in dest.iterdir()) == ["2025-01.parquet", "2025-03.parquet"]
