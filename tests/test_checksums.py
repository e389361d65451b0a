"""A copy with the right number of rows but other contents is found, on made-up leads."""

from __future__ import annotations

from tablepipes.operators.checksums import differing_buckets
from tablepipes.plans import leads


def test_differences_between_a_table_and_its_copy(spark):
    schema = "k string, a int, b string"
    rows = [(f"k{i}", i, "x") for i in range(50)] + [("k1", 1, "x"), (None, None, None), ("k2", None, "")]
    source = spark.createDataFrame(rows, schema)
    same = spark.createDataFrame(rows[::-1], schema).repartition(7)
    assert differing_buckets(source, same, ["k"]).count() == 0
    for place, changed in [(5, ("k5", 5, "y")), (50, ("k2", 2, "x")), (51, (None, None, "")), (52, ("k2", None, None))]:
        copy = spark.createDataFrame([*rows[:place], changed, *rows[place + 1:]], schema)
        assert differing_buckets(source, copy, ["k"]).count() >= 1
    found = differing_buckets(source.limit(0), source, ["k"], buckets=1).collect()
    assert [tuple(row) for row in found] == [(0, 0, 53)]


def test_a_stale_copy_of_the_leads_is_reported_and_left_alone(spark, tmp_path):
    row = lambda email, deal: ("Ann", "Lee", "Co", "1 Rd", "Rome", "x", "1", "1", "2", email, "w", deal)
    write = lambda rows: spark.createDataFrame(rows, leads.LEAD_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/leads.parquet")
    write([row("a@x", 5000), row("b@x", 10)])
    table = "lead_copy_under_test"
    leads.high_value_leads(spark, str(tmp_path), table)
    assert leads.stale_lead_copies(spark, str(tmp_path), table).count() == 0
    write([row("a@x", 6000), row("b@x", 10)])
    assert leads.stale_lead_copies(spark, str(tmp_path), table).count() == 1
    assert tuple(leads.lead_count_reconciliation(spark, str(tmp_path), table).first()) == (2, 1, 1)
    assert spark.table(table).first().DEAL_VALUE == 5000
