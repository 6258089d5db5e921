"""Country days, waves, delays, history and forecasts on rows written by hand. All places and figures are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import countries
from tests.rows import day, table

LATER = dt.datetime(2022, 1, 1)


def reports(spark, rows):
    return table(spark, "vaccination_reports", rows)


def cases(spark, rows):
    return table(spark, "daily_cases", rows)


def test_a_bad_count_is_quarantined_only_if_its_report_is_used(spark):
    daily = cases(spark, [
        {"date": day(0), "total_cases": 10.0, "population": 1000.0, "total_deaths": " 2.9 ", "new_deaths": "n/a", "reported_at": LATER},
        {"date": day(0), "total_deaths": "replaced by the row above"},
        {"date": day(1), "total_cases": 0.0, "total_deaths": "1"},
        {"date": day(2), "total_cases": None},
        {"location": "World", "continent": None, "date": day(0), "total_deaths": "a roll-up"},
    ])
    doses = reports(spark, [
        {"location": "a ", "date": day(0), "new_vaccinations": "5", "people_vaccinated": "4.0"},
        {"location": "A", "date": day(1), "new_vaccinations": "many", "people_vaccinated": "7", "reported_at": LATER},
        {"location": "A", "date": day(1), "new_vaccinations": "replaced"},
        {"location": "A", "date": day(2), "new_vaccinations": "6", "total_vaccinations": "not looked at"},
        {"location": "B", "date": day(0), "new_vaccinations": "no such country"},
    ])
    for copies in (1, 2):
        matched = countries.matched_reports(*(df if copies == 1 else df.union(df) for df in (daily, doses)))
        got = countries.country_days(matched).orderBy("date").drop("continent", "population", "new_cases").collect()
        assert [tuple(r) for r in got] == [
            ("A", day(0), 10.0, 2, None, 4, 5, 5, 20.0, 1.0),
            ("A", day(1), 0.0, 1, None, 7, None, 5, None, None),
            ("A", day(2), None, None, None, None, 6, 11, None, None),
        ]
        bad = countries.unconvertible_reports(matched).orderBy("source_table").collect()
        assert [(r["source_table"], r["failed_columns"], r["new_deaths"], r["total_deaths"], r["new_vaccinations"]) for r in bad] == [
            ("daily_cases", ["new_deaths"], "n/a", " 2.9 ", None), ("vaccination_reports", ["new_vaccinations"], None, None, "many"),
        ]


def test_coverage_takes_the_last_known_value_of_each_field(spark):
    daily = cases(spark, [
        {"date": day(1), "population": 200.0}, {"date": day(2), "population": None}, {"date": day(0), "population": 100.0},
        {"date": day(1), "population": 250.0, "reported_at": LATER}, {"location": "Zero", "date": day(0), "population": 0.0}, {"location": "None", "date": day(0)},
    ])
    doses = reports(spark, [
        {"location": " a", "date": day(5), "people_vaccinated": "100"}, {"location": "A", "date": day(6), "people_vaccinated": "50.7"},
        {"location": "A", "date": day(7), "people_vaccinated": "60"}, {"location": "A", "date": day(7), "people_vaccinated": None, "reported_at": LATER},
        {"location": "A", "date": day(8), "people_vaccinated": "?"}, {"location": "zero", "date": day(1), "people_vaccinated": "3"},
    ])
    got = countries.vaccination_coverage_latest(daily, doses).collect()
    assert [tuple(r) for r in got] == [("A", day(6), 50, 250.0, 20.0), ("None", None, None, None, None), ("Zero", day(1), 3, 0.0, None)]


def test_rollups_meet_the_members_that_report(spark):
    members = table(spark, "rollup_members", [{"rollup": "World", "location": name} for name in ("A", "B", "Missing", "A")] + [{"rollup": "Silent", "location": "A"}])
    world = {"location": "World", "continent": None}
    daily = cases(spark, [
        {**world, "date": day(0), "new_cases": 10.0, "new_deaths": "3"}, {**world, "date": day(1), "new_cases": 5.0}, {**world, "date": day(2), "new_deaths": "1"},
        {"date": day(0), "new_cases": 4.0, "new_deaths": "2"}, {"location": "B", "date": day(0), "new_cases": 3.0, "new_deaths": "bad"},
        {"location": "C", "date": day(0), "new_cases": 99.0}, {"date": day(1), "new_cases": None},
    ])
    got = countries.rollup_reconciliation(daily, members).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        ("World", day(0), 3, 2, 10.0, 7.0, 3.0, 3, 2, 1),
        ("World", day(1), 3, 1, 5.0, None, None, None, None, None),
        ("World", day(2), 3, 0, None, None, None, 1, None, None),
    ]


def test_waves_end_at_a_gap_and_stay_apart_when_close(spark):
    figures = {0: 700.0, 1: 700.0, 2: 700.0, 4: 700.0, 5: -7000.0, 6: 70000.0, 7: None}
    rows = [{"date": day(d), "new_cases": n, "population": 1e6} for d, n in figures.items()]
    rows += [{"location": "Nobody", "date": day(0), "new_cases": 9.0, "population": 0.0}, {"location": "World", "continent": None, "date": day(0), "new_cases": 1e9, "population": 1.0}]
    got = countries.case_waves(cases(spark, rows), threshold=100).orderBy("start_date").collect()
    # Day 3 has no report; on day 5 the average falls below the threshold for one day.
    assert [tuple(r) for r in got] == [
        ("A", day(0), day(2), 3, 2100.0, day(0), 700.0),
        ("A", day(4), day(4), 1, 700.0, day(4), 700.0),
        ("A", day(6), day(7), 2, 70000.0, day(7), 13020.0),
    ]


def test_coverage_steps_hold_the_last_count(spark):
    rows = [{"date": day(d), "population": 100.0, "new_cases": 10.0, "new_deaths": str(d)} for d in range(4)] + [{"date": day(4), "new_cases": 1.0}]
    doses = [{"date": day(1), "people_vaccinated": "19"}, {"date": day(3), "people_vaccinated": "250"}]
    days = countries.country_days(countries.matched_reports(cases(spark, rows), reports(spark, doses)))
    assert [tuple(r) for r in countries.fatality_by_coverage(days).collect()] == [
        (0, 1, 1, 10.0, 0, 0.0), (10, 1, 2, 20.0, 3, 15.0), (100, 1, 1, 10.0, 3, 30.0),
    ]


def test_the_delay_between_cases_and_deaths_is_found(spark):
    waves = 1000 * (1 + np.sin(np.arange(160) / 9)) + 50 * (np.arange(160) % 5)
    rows = [{"date": day(d), "new_cases": float(int(waves[d])), "new_deaths": str(int(waves[d - 11]) // 50) if d >= 11 else None} for d in range(160)]
    rows += [{"location": "Flat", "date": day(d), "new_cases": 5.0, "new_deaths": "1"} for d in range(7, 60)]
    rows += [{"location": "Short", "date": day(d), "new_cases": float(d), "new_deaths": str(d)} for d in range(29)]
    got = {r["location"]: r for r in countries.death_delays(cases(spark, rows)).collect()}
    assert (got["A"]["delay_days"], got["A"]["n_pairs"]) == (11, 149)
    assert got["A"]["correlation"] > 0.99 and got["A"]["fatality_pct"] == pytest.approx(2, abs=0.1)
    assert tuple(got["Short"])[1:] == (None, None, None, None)


def test_history_keeps_figures_that_change_back(spark):
    at = [dt.datetime(2021, 2, n) for n in range(1, 6)]
    published = ["5", "5.0", "6", None, "5"]
    rows = [{"date": day(0), "new_deaths": n, "new_cases": 1.0, "reported_at": t} for n, t in zip(published, at)]
    history = countries.case_report_history(cases(spark, rows[::-1] + rows))
    got = [(r["new_deaths"], r["valid_from"], r["valid_to"]) for r in history.orderBy("valid_from").collect()]
    assert got == [(5, at[0], at[2]), (6, at[2], at[3]), (None, at[3], at[4]), (5, at[4], None)]
    for moment, want in ((at[0] - dt.timedelta(1), []), (at[1], [5]), (at[2], [6]), (at[4] + dt.timedelta(99), [5])):
        assert [r["new_deaths"] for r in countries.known_at(history, F.lit(moment)).collect()] == want


def test_a_forecast_never_sees_the_days_it_is_tested_on(spark):
    weekly = [{"date": day(d), "new_cases": 700.0 if d % 7 == 3 else 0.0} for d in range(70)]
    got = countries.case_forecast(cases(spark, weekly)).orderBy("date").collect()
    assert [r["date"] for r in got] == [day(d) for d in range(56, 84)]
    assert [r["forecast"] for r in got] == pytest.approx([700.0 if d % 7 == 3 else 0.0 for d in range(56, 84)])
    changed = [{**r, "new_cases": -5.0} if i >= 56 else r for i, r in enumerate(weekly)]
    again = countries.case_forecast(cases(spark, changed)).orderBy("date").collect()
    assert [r["forecast"] for r in again[:14]] == [r["forecast"] for r in got[:14]] and all(r["forecast"] >= 0 for r in again)
    single = countries.case_forecast(cases(spark, [{"date": day(0), "new_cases": None}])).collect()
    assert len(single) == 28 and {r["forecast"] for r in single} == {0.0}


def test_forecasts_beat_the_mean_of_the_last_week(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast = jobs.case_forecast(spark, data_dir).toPandas().dropna()
    latest = jobs.daily_cases_latest(spark, data_dir).where("continent IS NOT NULL").select("location", "date", "new_cases").toPandas().sort_values("date")
    plain = 0.0
    for location, tested in forecast.groupby("location"):
        its = latest[latest.location == location]
        before = its[its.date <= its.date.max() - dt.timedelta(14)].new_cases.dropna()
        plain += (tested.new_cases - (before[-7:].mean() if len(before) else 0)).abs().sum()
    assert forecast.location.nunique() >= 20
    assert (forecast.forecast - forecast.new_cases).abs().sum() <= 0.5 * plain
