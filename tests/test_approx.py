"""The approximate per-season statistics against exact answers computed by brute force."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import cricket
from tallyspark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return read_table(spark, d, "matches"), read_table(spark, d, "deliveries")


def test_distinct_batsmen_within_five_percent(tables):
    matches, deliveries = tables
    got = {r["season"]: r["n_batsmen"] for r in cricket.approx_batsmen_per_season(matches, deliveries).collect()}
    exact = {
        r["season"]: r["n"]
        for r in cricket.season_deliveries(matches, deliveries)
        .where(F.col("season").isNotNull() & F.col("batsman").isNotNull())
        .groupBy("season")
        .agg(F.count_distinct("batsman").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    close = [s for s in exact if abs(got[s] - exact[s]) <= 0.05 * exact[s]]
    assert len(close) >= 0.95 * len(exact)


def test_innings_median_rank_within_one_percent(tables):
    matches, deliveries = tables
    got = {r["season"]: (r["median_runs"], r["n_innings"])
           for r in cricket.approx_innings_runs_median(matches, deliveries).collect()}

    # Brute force: every innings total of every season, gathered in the test (small sample tables).
    seasons = cricket.with_season(matches).where(F.col("season").isNotNull()).select("id", "season").distinct()
    innings = cricket.innings_totals(deliveries).where(F.col("inning").isin(1, 2))
    totals: dict[int, list[int]] = {}
    for r in innings.join(seasons, "id").select("season", "runs").collect():
        totals.setdefault(r["season"], []).append(r["runs"])

    assert set(got) == set(totals)
    for season, values in totals.items():
        values.sort()
        median, n = got[season]
        assert n == len(values)
        lowest, highest = bisect.bisect_left(values, median), bisect.bisect_right(values, median)
        # With an even count either middle rank is the median; one rank of slack covers both.
        middle, slack = n / 2, 0.01 * n
        assert lowest <= middle + slack + 1 and highest >= middle - slack - 1, season
