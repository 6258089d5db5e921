"""Distinct rows of wide tables, whatever share of them has copies."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyspark.operators import dedup

ROWS = [(1, "a", 0.5), (1, "a", 0.5), (1, None, 0.5), (1, None, 0.5), (None, None, None), (None, None, None), (2, "a", 0.0), (2, "a", -0.0), (3, "b", None)]


@pytest.mark.parametrize("words", [1, dedup.BITMAP_WORDS])
def test_wide_rows_are_distinct_also_where_marks_are_shared(spark, monkeypatch, words):
    monkeypatch.setattr(dedup, "BITMAP_WORDS", words)
    rows = ROWS + [(i, "once", 1.0) for i in range(500)] + [(i, "twice", 1.0) for i in range(100)] * 2
    df = spark.createDataFrame(rows, "n long, name string, x double").repartition(7)
    got = dedup.distinct_wide_rows(df)
    assert got.columns == df.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, df.distinct().collect())) == Counter(set(rows))


def test_an_empty_table_has_no_distinct_rows(spark):
    assert dedup.distinct_wide_rows(spark.createDataFrame([], "n long, name string")).isEmpty()


@pytest.mark.parametrize("words", [1, dedup.BITMAP_WORDS])
def test_copies_are_found_in_series_of_numbered_rows(spark, monkeypatch, words):
    monkeypatch.setattr(dedup, "BITMAP_WORDS", words)
    rows = [(s, n, "x") for s in range(50) for n in range(7)]
    rows += rows[::9] * 2  # copies
    rows += [(1, 2, "y"), (2, 66, "x"), (None, 1, "x"), (None, 1, "x"), (3, None, "x"), (3, None, "x"), (3, None, None), (99, None, "x"), (4, -1, "x"), (4, -1, "x")]
    df = spark.createDataFrame(rows, "s long, n long, name string").repartition(7)
    got = dedup.distinct_wide_rows(df, series=["s"], number="n")
    assert got.columns == df.columns
    assert Counter(map(tuple, got.collect())) == Counter(set(rows))


def test_distinct_rows_that_differ_in_a_number_alone_are_counted(spark):
    numbers = [0, 1, 63, 64, 127, 128, -1, -64, -65, 2**63 - 1, -(2**63), None]
    rows = [(name, n, x) for name in ("a", None) for n in numbers for x in (1, None)] + [("b", None, 1)]
    df = spark.createDataFrame(rows * 3, "name string, n long, x long").repartition(5)
    got = dedup.distinct_rows(df, counted="n")
    assert got.columns == ["name", "x", "n_rows"]
    counts = Counter()
    for r in got.collect():
        counts[r["name"], r["x"]] += r["n_rows"]
    assert counts == Counter((name, x) for name, _, x in rows)
    assert dedup.distinct_rows(df.limit(0), counted="n").isEmpty()
