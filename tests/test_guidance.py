"""Similar essays against plain arithmetic, leak-free track records, and lossless files."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundcast.operators import similar
from fundcast.plans import guidance, repair
from fundcast.sources import delimited
from fundcast.sources.tables import SCHEMAS


def nearest(docs, query, k):
    counts = {i: Counter(terms) for i, terms in docs.items() if terms}
    held = Counter(term for own in counts.values() for term in own)
    vectors = {i: {t: c * (math.log((1 + len(counts)) / (1 + held[t])) + 1) for t, c in own.items()} for i, own in counts.items()}
    size = lambda v: math.sqrt(sum(w * w for w in v.values()))
    scored = [(-round(sum(w * v[t] for t, w in vectors[query].items() if t in v) / size(v) / size(vectors[query]), 9), i)
              for i, v in vectors.items() if i >= 1000 and vectors[query].keys() & v.keys()]
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]


def test_most_similar_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(similar, "DOCUMENTS", 40)
    rng = random.Random(7)
    words = ["the", "and", *(f"w{i}" for i in range(120))]
    essay = lambda: rng.choices(words, k=rng.choice([1, 5, 60]), weights=[60, 40] + [1] * 120)
    docs = {i: essay() for i in [*range(25), *range(1000, 1300)]}
    docs |= {25: [], 26: None, 27: ["unshared"], 1400: [], 1401: [*docs[3]], 1402: [*reversed(docs[3])]}
    rows = similar.weighted_rows(spark.createDataFrame([*docs.items()], "id long, toks array<string>"), "toks")
    for block in (5000, 7):
        got: dict = {}
        for r in similar.most_similar(rows.where("id < 1000"), rows.where("id >= 1000"), 5, block).orderBy("query", "rank").collect():
            got.setdefault(r["query"], []).append((r["rank"], r["id"], pytest.approx(r["similarity"], abs=2e-9)))
        assert got == {i: expected for i in range(28) if docs[i] and (expected := nearest(docs, i, 5))}


def _projects(spark, rows):
    return spark.createDataFrame(rows, "project_id string, teacher_id string, project_posted_date date, project_current_status string, "
                                       "project_fully_funded_date date, project_expiration_date date")


def test_track_record_knows_only_the_past(spark):
    rng = random.Random(3)
    day = lambda low, high: dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(low, high))
    rows = [(f"p{i}", f"t{i % 3}", day(0, 60), rng.choice(["Fully Funded", "Expired", "Live", "Other"]), rng.choice([None, day(0, 120)]), day(0, 150)) for i in range(300)]
    cut = dt.date(2015, 2, 1)
    every = {r["project_id"]: r for r in guidance.track_record(_projects(spark, rows)).collect()}
    early = {r["project_id"]: r for r in guidance.track_record(_projects(spark, [r for r in rows if r[2] <= cut])).collect()}
    assert early == {i: every[i] for i in early} and len(every) == 300
    assert all(r["earlier_funded"] + r["earlier_unfunded"] <= r["earlier_projects"] for r in every.values())
    first = min(row[2] for row in rows if row[1] == "t0")
    assert {every[r[0]]["earlier_projects"] for r in rows if r[1] == "t0" and r[2] == first} == {0}


def test_files_give_back_every_value(spark):
    # Odd cells made up for the test: line breaks, quotes, backslashes, blanks and missing-value tokens.
    cells = [None, "", "a\rb", "a\r\nb", "\n", '"', 'q"q,', "\\", '\\"', " lead", "trail\t", "é🎉 ", "#c", "NA", "null", " NA", "Na", '""', " ", "x" * 200_000]
    day = dt.date(2016, 2, 29)
    rows = [(cell or f"id{i}", *[cell] * 2, 2**53 + i, *[cell] * 9, [0.1, 1e300, math.pi, float("inf"), None][i % 5], day, None, cell, day) for i, cell in enumerate(cells)]
    schema = SCHEMAS["projects"]
    table = spark.createDataFrame(rows, schema).repartition(3)
    folder = tempfile.mkdtemp(prefix="handover-")
    delimited.write_delimited(table.select(*reversed(table.columns)), f"{folder}/1", rows_per_file=4)
    once = delimited.read_delimited(spark, f"{folder}/1", schema, "project_id")
    delimited.write_delimited(once, f"{folder}/2")
    twice = delimited.read_delimited(spark, f"{folder}/2", schema, "project_id")
    kept = lambda row: tuple(None if i and value in delimited.MISSING else value for i, value in enumerate(row))
    assert once.schema == schema
    assert {r[0]: tuple(r) for r in once.collect()} == {row[0]: kept(row) for row in rows} == {r[0]: tuple(r) for r in twice.collect()}


def test_tokens_in_number_columns_and_bad_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tokens-")
    with open(f"{folder}/a.csv", "w") as file:
        file.write("donor_zip,donor_id\nNA,1\n12,2\nN/A,3\n")
    schema = spark.createDataFrame([], "donor_id string, donor_zip int").schema
    assert [r["donor_zip"] for r in delimited.read_delimited(spark, folder, schema, "donor_id").orderBy("donor_id").collect()] == [None, 12, None]
    with open(f"{folder}/a.csv", "a") as file:
        file.write("twelve,4\n")
    with pytest.raises(Exception, match="twelve"):
        delimited.read_delimited(spark, folder, schema, "donor_id").collect()


def test_repaired_lines_need_no_second_repair(spark):
    rows = [("p", "pen", 1.0, 2.0, "A"), ("p", "pen", 3.0, 4.0, "A"), ("p", "pen", 9.0, 50.0, "B"), ("q", "pen", None, None, "A"), ("q", "pen", 1.0, None, "C"),
            ("q", "pen", 1.0, None, None), ("q", "Pen", None, None, "A"), ("q", None, None, 1.0, "A")]
    once = repair.repair(spark.createDataFrame(rows, "project_id string, resource_item_name string, resource_quantity double, resource_unit_price double, resource_vendor_name string"))
    found = {tuple(r)[1:] for r in once.where("project_id = 'q'").collect()}
    assert found == {("pen", 1.0, 3.0, "A", True, True), ("pen", 1.0, 4.0, "C", False, True), ("pen", 1.0, 4.0, None, False, True),
                     ("Pen", None, None, "A", False, False), (None, None, 1.0, "A", False, False)}
    twice = repair.repair(once.select(*repair.LINES))
    assert twice.where("price_filled OR quantity_filled").count() == 0 and twice.count() == len(rows)


def test_differences_cancel_out_within_a_state(spark, sf001):
    rows = guidance.school_repeat_funding(spark, sf001)
    sums = rows.groupBy("school_state").agg(F.sum(F.col("difference") * F.col("projects")).alias("sum"))
    assert sums.where(F.abs("sum") > 1e-9).count() == 0 and rows.count() > 0
