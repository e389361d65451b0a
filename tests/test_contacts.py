"""Contacts linked and stacked from small made-up sources, against a plain union-find and Python counts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from tablepipes.operators.row_ids import with_row_ids
from tablepipes.plans import contacts
from tablepipes.plans.customer_pii import read_customers
from tablepipes.plans.leads import LEAD_SCHEMA, read_leads
from tablepipes.sinks.writers import write_csv
from tablepipes.tables import read_table

CUSTOMERS = "first_name string, last_name string, email string, phone_number string, City string, Postal_Code string"
VISITORS = "full_name string, company string, email string, wants_demo string"


def lead(email="", phone1="", phone2="", name="Ann"):
    return (name, "Lee", "Lee, Ann & Co", "1 \"Old\" Rd", "Rome", "x", "00123", phone1, phone2, email, "w", 10)


def plain_links(sources: dict) -> dict:
    """Identifier -> contact and counts by rows, found one row at a time."""
    parent, counts = {}, defaultdict(Counter)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for name, rows in sources.items():
        emails, phones = contacts.IDENTIFIERS[name]
        for row in rows.collect():
            ids = {"email:" + row[c].strip(" \t\r\n").lower() for c in emails if (row[c] or "").strip(" \t\r\n")}
            ids |= {"phone:" + digits for c in phones if (digits := re.sub("[^0-9]", "", row[c] or ""))}
            parent |= {found: found for found in ids if found not in parent}
            for found in ids:
                counts[found][name] += 1
                one, two = sorted([root(found), root(min(ids))])
                parent[two] = one
    return {x: (root(x), *(counts[x][name] for name in sources)) for x in parent}


def linked(frame) -> dict:
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.fixture
def sources(spark):
    """A chain over a hundred rows, a number on many rows, blank identifiers, and repeated rows."""
    chain = [lead(f"p{i}@x.org", f"+{1000 + i}", f"({1001 + i})") for i in range(100)]
    leads = chain + [lead(" A@B.c\t", "555 01"), lead("a@b.C", "none", "555-01"), lead("", "", ""), lead("", "7", "7")]
    customers = [("Bo", "Li", f"c{i}@x.org", "9 9 9", " Bonn ", "") for i in range(300)]
    customers += [("Bo", "Li", None, None, None, None)] * 3 + [("Cy", "Ray", "z@z.z", "1100", None, "1")] * 2
    visitors = [("Di Roe", " ", "Z@Z.z ", "Yes"), ("Di Roe", "x", "", ""), ("Ed", None, "solo@x.org", "No")]
    return {"leads": spark.createDataFrame(leads, LEAD_SCHEMA), "customer_pii": spark.createDataFrame(customers, CUSTOMERS),
            "booth_visitors": spark.createDataFrame(visitors, VISITORS)}


def test_identifiers_are_linked_through_chains_of_any_length(sources):
    found = linked(contacts.link_identities(sources))
    assert found == plain_links(sources)
    assert found["email:z@z.z"] == ("email:p0@x.org", 0, 2, 1)
    assert found["phone:7"][1] == 1  # twice on one row
    empty = {name: rows.limit(0) for name, rows in sources.items()}
    assert contacts.link_identities(empty).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_identities_of_the_given_tables(spark, data_root, tables, tmp_path):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables under the test data folder")
    visitors, path = read_table(spark, folder, "booth_visitors"), str(tmp_path / "leads")
    write_csv(read_leads(spark, folder), path)
    table = f"customers_{tables.replace('.', '_')}"
    read_customers(spark, folder).write.mode("overwrite").saveAsTable(table)
    expected = plain_links({"leads": read_leads(spark, folder), "customer_pii": spark.table(table), "booth_visitors": visitors})
    assert linked(contacts.contact_identities(spark, path, table, visitors)) == expected


def test_every_row_is_in_the_register_once(sources):
    rows = contacts.stack_contacts(sources).collect()
    assert len(rows) == len({r.row_id for r in rows}) == sum(frame.count() for frame in sources.values())
    visitors = Counter(tuple(r)[2:] for r in rows if r.source == "booth_visitors")
    nothing = (None,) * 4
    assert visitors == Counter([(None, None, "Di Roe", None, "Z@Z.z", *nothing), (None, None, "Di Roe", "x", None, *nothing),
                                (None, None, "Ed", None, "solo@x.org", *nothing)])


def test_row_ids_do_not_depend_on_the_other_rows(spark):
    rows = [("a", None), ("a", None), ("a", ""), (None, "a")] + [("hot", "x")] * 95
    frame = spark.createDataFrame(rows, "source_text string, row_id string")
    ids = lambda df: Counter((r.id, r.source_text, r[3]) for r in with_row_ids(df, "t", "id", "from", copies=10).collect())
    before = ids(frame.repartition(7))
    assert len(before) == len(rows) and set(before.values()) == {1}
    more = spark.createDataFrame([("b", "c"), ("hot", "x"), ("a", "a")], frame.schema)
    after = ids(more.union(frame).coalesce(1))
    assert not before - after and len(after) == len(rows) + 3
