"""Versions of reviews against a look-up in the snapshots themselves.  All rows are made up."""

from __future__ import annotations

import random

from curato.operators.versions import review_versions, state_at

DDL = "id string, odate string, rating int, comment string"


def test_any_day_finds_what_was_published_last(spark):
    rng = random.Random(4)
    rows = {(f"r{i}", f"202401{d:02}", rng.choice([None, 1, 1, 2]), rng.choice([None, "", "A"])) for i in range(12) for d in sorted(rng.sample(range(1, 29), rng.randint(1, 9)))}
    versions = review_versions(spark.createDataFrame([*rows, *list(rows)[:3], (None, "20240101", 1, "A")], DDL))
    days = [f"202401{d:02}" for d in range(0, 31)]
    moments = spark.createDataFrame([(f"r{i}", day, k) for i in range(13) for k, day in enumerate(days)] + [(None, "20240105", 0), ("r1", None, 0)], "id string, day string, n int")
    got = {(r.id, r.day): (r.rating, r.comment) for r in state_at(versions, moments).collect()}
    expected = {}
    for i in range(12):
        for day in days:
            if past := [r for r in rows if r[0] == f"r{i}" and r[1] <= day]:
                expected[f"r{i}", day] = max(past, key=lambda r: r[1])[2:]
    assert got == expected


def test_versions_of_one_review(spark):
    rows = [("a", "20240101", 1, None), ("a", "20240103", 1, None), ("a", "20240104", 2, None), ("a", "20240109", 1, None)]
    got = [tuple(r) for r in review_versions(spark.createDataFrame(rows, DDL)).orderBy("version").collect()]
    assert got == [("a", 1, "20240101", "20240104", 2, 1, None), ("a", 2, "20240104", "20240109", 1, 2, None), ("a", 3, "20240109", None, 1, 1, None)]
