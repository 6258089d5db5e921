"""The library's NULL, tie, cast, date, frame and join rules, on small tables built here.

Each test builds a handful of rows, including awkward ones (NULLs, ties,
repeated rows, padded or re-cased text), and checks the exact result. All
names, places and figures in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import differs_keep_null, equals_or_false, percent, text_to_bigint, year_of
from tallyspark.functions.numbers import has_fraction, text_to_double
from tallyspark.operators import (
    column_listing,
    conversion_losses,
    convert_or_quarantine,
    frequency,
    join_suffixed,
    keep_largest_per_group,
    latest_per_key,
    modes,
    null_counts,
    running_total,
    shape,
    share,
    top_k,
)
from tallyspark import jobs
from tallyspark.plans import cricket, epidemic
from tallyspark.sources.tables import DAILY_CASES, DAILY_VACCINATIONS, DELIVERIES, MATCHES
from tallyspark.sources.views import read_view, store_catalog_view, store_view

D = dt.date


def _matches(spark, rows):
    """Match rows given as dicts; unnamed columns are NULL except the promised ones."""
    filled = {"neutral_venue": 0, "team1": "T1", "team2": "T2", "toss_winner": "T1", "toss_decision": "bat",
              "eliminator": "N", "umpire1": "U", "venue": "V"}
    data = [tuple({**filled, **r}.get(f.name) for f in MATCHES.fields) for r in rows]
    return spark.createDataFrame(data, MATCHES)


def _deliveries(spark, rows):
    filled = {"inning": 1, "over": 0, "ball": 1, "non_striker": "NS", "bowler": "B", "batsman_runs": 0,
              "extra_runs": 0, "non_boundary": 0, "is_wicket": 0, "batting_team": "T1", "bowling_team": "T2"}
    data = [tuple({**filled, **r}.get(f.name) for f in DELIVERIES.fields) for r in rows]
    return spark.createDataFrame(data, DELIVERIES)


def _cases(spark, rows):
    filled = {"iso_code": "AAA", "reported_at": dt.datetime(2021, 1, 1)}
    data = [tuple({**filled, **r}.get(f.name) for f in DAILY_CASES.fields) for r in rows]
    return spark.createDataFrame(data, DAILY_CASES)


def _vaccinations(spark, rows):
    filled = {"iso_code": "AAA"}
    data = [tuple({**filled, **r}.get(f.name) for f in DAILY_VACCINATIONS.fields) for r in rows]
    return spark.createDataFrame(data, DAILY_VACCINATIONS)


def _values(df, *cols):
    return [tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()]


# ------------------------------------------------------------------ missing values in comparisons


def test_not_equal_keeps_missing_values(spark):
    m = _matches(spark, [
        {"id": 1, "venue": "A", "result": "runs"},
        {"id": 2, "venue": "A", "result": None},
        {"id": 3, "venue": "B", "result": "wickets"},
        {"id": 4, "venue": "C", "result": None},
        {"id": 5, "venue": "C", "result": "tie"},
    ])
    kept = m.where(differs_keep_null("result", "runs"))
    assert sorted(_values(kept, "id")) == [2, 3, 4, 5]
    # A and C have two rows each among results that are not 'runs' only if NULLs are kept.
    assert _values(cricket.venue_mode_not_runs(m), "venue") == ["C"]
    pdf = pd.DataFrame({"venue": ["A", "A", "B", "C", "C"], "result": ["runs", None, "wickets", None, "tie"]})
    assert list(pdf.venue[pdf.result != "runs"].mode()) == ["C"]


def test_column_equality_is_false_when_missing(spark):
    m = _matches(spark, [
        {"id": 1, "toss_winner": "X", "winner": "X"},
        {"id": 2, "toss_winner": "X", "winner": "Y"},
        {"id": 3, "toss_winner": "X", "winner": None},
        {"id": 4, "toss_winner": "X ", "winner": "X"},
    ])
    got = dict(_values(cricket.toss_winner_won_counts(m), "toss_winner_won", "n"))
    assert got == {False: 3, True: 1}
    both_null = spark.createDataFrame([(None, None)], "a string, b string")
    assert both_null.select(equals_or_false("a", "b")).first()[0] is False


# ------------------------------------------------------------------ modes, frequencies, ties


def test_mode_returns_every_tied_value_in_order(spark):
    m = _matches(spark, [{"id": i, "winner": w} for i, w in enumerate(["Z", "A", "Z", "A", "M", None, None, None])])
    assert _values(cricket.winner_mode_not_runs(m), "winner") == ["A", "Z"]


def test_mode_of_empty_input_has_no_rows(spark):
    m = _matches(spark, [{"id": 1, "winner": None, "result": None}, {"id": 2, "winner": "A", "result": "runs"}])
    assert cricket.winner_mode_not_runs(m).count() == 0
    assert modes(m.where(F.lit(False)), "venue").count() == 0


def test_frequency_drops_missing_and_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", None, "b", "a", "c", None, None]], "v string")
    assert _values(frequency(df, "v"), "v", "n") == [("a", 2), ("b", 2), ("c", 1)]


def test_top_k_keeps_at_most_k_rows_ties_by_key(spark):
    d = _deliveries(spark, [{"id": 1, "ball": i, "batsman": b, "batsman_runs": r}
                            for i, (b, r) in enumerate([("b", 4), ("a", 4), ("c", 6), ("d", 1), (None, 9)])])
    assert _values(cricket.top_run_scorers(d, k=3), "batsman", "runs") == [("c", 6), ("a", 4), ("b", 4)]
    assert cricket.top_run_scorers(d, k=10).count() == 4


def test_top_k_puts_nulls_last_when_descending(spark):
    df = spark.createDataFrame([("a", None), ("b", 2), ("c", 1)], "k string, m bigint")
    assert _values(top_k(df, 3, F.desc("m"), F.asc("k")), "k") == ["b", "c", "a"]


def test_keep_largest_per_group_keeps_ties(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 4), (2, "d", 1)], "g int, k string, m int")
    got = sorted(_values(keep_largest_per_group(df, ["g"], "m"), "g", "k"))
    assert got == [(1, "a"), (1, "b"), (2, "d")]


def test_share_is_unrounded_and_sums_to_100(spark):
    d = _deliveries(spark, [{"id": 1, "ball": i, "batsman": "P", "dismissal_kind": k}
                            for i, k in enumerate(["bowled"] + ["caught"] * 15 + [None] * 3)])
    got = _values(cricket.player_dismissal_share(d, "P"), "dismissal_kind", "n", "pct")
    assert got == [("caught", 15, 93.75), ("bowled", 1, 6.25)]
    assert math.isclose(sum(p for _, _, p in got), 100.0)


def test_player_dismissals_counts_only_that_player_out(spark):
    d = _deliveries(spark, [
        {"id": 1, "ball": 1, "batsman": "P", "dismissal_kind": "run out", "player_dismissed": "Q"},
        {"id": 1, "ball": 2, "batsman": "Q", "dismissal_kind": "run out", "player_dismissed": "P"},
        {"id": 1, "ball": 3, "batsman": "P", "dismissal_kind": "bowled", "player_dismissed": "P"},
    ])
    assert _values(cricket.player_dismissals(d, "P"), "dismissal_kind", "n") == [("bowled", 1), ("run out", 1)]
    assert _values(cricket.player_dismissal_share(d, "P"), "dismissal_kind", "n") == [("bowled", 1), ("run out", 1)]


# ------------------------------------------------------------------ missing group keys and empty sums


def test_sql_style_peak_keeps_a_null_group(spark):
    c = _cases(spark, [
        {"location": "L", "date": D(2021, 1, 1), "population": None, "total_cases": 5.0},
        {"location": "L", "date": D(2021, 1, 2), "population": 100.0, "total_cases": 10.0},
        {"location": "L", "date": D(2021, 1, 3), "population": 0.0, "total_cases": 12.0},
    ])
    got = _values(epidemic.peak_infection_rate(c), "population", "peak_cases", "infected_pct")
    assert got == [(100.0, 10.0, 10.0), (None, 5.0, None), (0.0, 12.0, None)]


def test_grouped_run_sum_is_zero_when_all_missing(spark):
    m = _matches(spark, [{"id": 1, "date": "2010-04-01"}, {"id": 2, "date": "2011-04-01"}])
    d = _deliveries(spark, [{"id": 1, "ball": 1, "total_runs": None}, {"id": 3, "ball": 1, "total_runs": 7}])
    assert _values(cricket.runs_per_season(m, d), "season", "total_runs") == [(2010, 0), (2011, 0)]


def test_global_sum_of_nothing_is_null(spark):
    c = _cases(spark, [{"location": "World", "continent": None, "date": D(2021, 1, 1), "new_cases": 3.0}])
    assert _values(epidemic.global_totals(c), "total_cases", "total_deaths", "death_pct") == [(None, None, None)]


def test_runs_per_match_pairs_by_season_and_counts_matches_without_balls(spark):
    m = _matches(spark, [
        {"id": 1, "date": "2010-04-01"}, {"id": 2, "date": "2010-04-02"}, {"id": 3, "date": "2012-05-01"},
        {"id": 3, "date": "2012-05-01"}, {"id": 4, "date": "TBC"},
    ])
    d = _deliveries(spark, [
        {"id": 1, "ball": 1, "total_runs": 4}, {"id": 1, "ball": 2, "total_runs": 2},
        {"id": 3, "ball": 1, "total_runs": 1}, {"id": 4, "ball": 1, "total_runs": 100},
        {"id": 9, "ball": 1, "total_runs": 50},
    ])
    got = _values(cricket.runs_per_match(m, d), "season", "n_matches", "total_runs", "runs_per_match")
    assert got == [(2010, 2, 6, 3.0), (2012, 2, 2, 1.0)]


# ------------------------------------------------------------------ numbers stored as text


@pytest.mark.parametrize(
    "text, want",
    [("12", 12), ("12.0", 12), (" 12 ", 12), ("12.9", 12), ("-2.9", -2), ("+7", 7), (".5", 0), ("3.", 3),
     ("", None), ("n/a", None), ("1e3", None), ("1,000", None), ("Infinity", None), ("0x1A", None),
     ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807), (None, None)],
)
def test_text_to_bigint(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_to_bigint("t")).first()[0] == want


def test_text_to_double_and_fraction_flag(spark):
    df = spark.createDataFrame([(t,) for t in [" 12.5 ", "12.0", "n/a", "1d", None]], "t string")
    got = [tuple(r) for r in df.select(text_to_double("t"), has_fraction("t")).collect()]
    assert got == [(12.5, True), (12.0, False), (None, False), (None, False), (None, None)]


def test_numeric_max_is_not_textual(spark):
    c = _cases(spark, [
        {"location": "L", "continent": "C", "date": D(2021, 1, i + 1), "total_deaths": t}
        for i, t in enumerate(["9", "10", " 11.7 ", "n/a", ""])
    ])
    assert _values(epidemic.peak_deaths_by_country(c), "location", "peak_deaths") == [("L", 11)]


def test_conversion_losses_and_quarantine_partition_the_input(spark):
    v = _vaccinations(spark, [
        {"location": "L", "date": D(2021, 1, 1), "new_vaccinations": "5", "new_tests": "1.5"},
        {"location": "L", "date": D(2021, 1, 2), "new_vaccinations": "n/a"},
        {"location": "L", "date": D(2021, 1, 3), "new_vaccinations": None, "people_vaccinated": ""},
        {"location": "L ", "date": D(2021, 1, 4), "total_vaccinations": "5000000000"},
    ])
    typed, bad = convert_or_quarantine(v, epidemic.VACCINATION_TEXT_COUNTS)
    assert typed.count() + bad.count() == v.count()
    assert sorted(_values(typed, "location", "new_tests", "total_vaccinations")) == [("L", 1, None), ("L ", None, 5000000000)]
    assert sorted(tuple(r) for r in bad.select("date", "failed_columns").collect()) == [
        (D(2021, 1, 2), ["new_vaccinations"]), (D(2021, 1, 3), ["people_vaccinated"])]
    assert dict(typed.dtypes)["new_vaccinations"] == "bigint"
    losses = {r["column_name"]: (r["n_text"], r["n_failed"], r["n_fraction"])
              for r in conversion_losses(v, "daily_vaccinations", epidemic.VACCINATION_TEXT_COUNTS).collect()}
    assert losses == {"new_tests": (1, 0, 1), "total_vaccinations": (1, 0, 0), "people_vaccinated": (1, 1, 0),
                      "new_vaccinations": (2, 1, 0)}


def test_division_by_zero_or_null_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (1.0, 8.0), (-3.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [None, None, None, 12.5, -75.0]


# ------------------------------------------------------------------ windows


def test_running_total_uses_a_range_frame(spark):
    df = spark.createDataFrame(
        [("L", D(2021, 1, 1), None), ("L", D(2021, 1, 2), 5), ("L", D(2021, 1, 2), 1), ("L", D(2021, 1, 3), None),
         ("L", D(2021, 1, 5), 2), ("M", D(2021, 1, 1), 7)],
        "loc string, d date, v bigint",
    )
    got = sorted(tuple(r) for r in df.select("loc", "d", running_total(F.col("v"), "loc", "d")).collect())
    assert got == [("L", D(2021, 1, 1), None), ("L", D(2021, 1, 2), 6), ("L", D(2021, 1, 2), 6),
                   ("L", D(2021, 1, 3), 6), ("L", D(2021, 1, 5), 8), ("M", D(2021, 1, 1), 7)]


def test_seven_day_average_counts_calendar_days(spark):
    c = _cases(spark, [{"location": "L", "date": D(2021, 1, d), "new_cases": v}
                       for d, v in [(1, 7.0), (2, None), (7, 1.0), (8, 4.0), (20, 3.0)]])
    got = sorted(_values(epidemic.seven_day_average_cases(c), "date", "avg_new_cases", "n_values"))
    assert got == [(D(2021, 1, 1), 7.0, 1), (D(2021, 1, 2), 7.0, 1), (D(2021, 1, 7), 4.0, 2),
                   (D(2021, 1, 8), 2.5, 2), (D(2021, 1, 20), 3.0, 1)]


def test_downward_corrections_compare_with_earlier_dates_only(spark):
    c = _cases(spark, [{"location": "L", "date": D(2021, 1, d), "total_cases": v}
                       for d, v in [(1, 10.0), (2, 12.0), (3, 11.0), (4, None), (5, 12.0), (6, 9.0)]])
    got = sorted(_values(epidemic.cases_downward_corrections(c), "date", "previous_peak", "shortfall"))
    assert got == [(D(2021, 1, 3), 12.0, 1.0), (D(2021, 1, 6), 12.0, 3.0)]


def test_weekly_sums_start_on_monday(spark):
    # 2021-01-03 is a Sunday, 2021-01-04 a Monday.
    c = _cases(spark, [{"location": "L", "date": D(2021, 1, d), "new_cases": v}
                       for d, v in [(3, 1.0), (4, 2.0), (10, None), (11, None)]])
    got = sorted(_values(epidemic.weekly_new_cases(c), "week_start", "new_cases", "n_days"))
    assert got == [(D(2020, 12, 28), 1.0, 1), (D(2021, 1, 4), 2.0, 2), (D(2021, 1, 11), None, 1)]


# ------------------------------------------------------------------ latest report and repeated rows


def test_latest_report_wins_wherever_it_sits(spark):
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1)
    c = _cases(spark, [
        {"location": "L", "date": D(2021, 1, 1), "total_cases": 10.0, "reported_at": t1},
        {"location": "L", "date": D(2021, 1, 1), "total_cases": 5.0, "reported_at": t0},
        {"location": "L", "date": D(2021, 1, 2), "total_cases": 6.0, "reported_at": t0},
        {"location": "L", "date": D(2021, 1, 2), "total_cases": 6.0, "reported_at": t0},
        {"location": "l", "date": D(2021, 1, 2), "total_cases": 1.0, "reported_at": t0},
    ])
    got = sorted(_values(epidemic.latest_reports(c), "location", "date", "total_cases"))
    assert got == [("L", D(2021, 1, 1), 10.0), ("L", D(2021, 1, 2), 6.0), ("l", D(2021, 1, 2), 1.0)]
    generic = latest_per_key(c.repartition(3), ["location", "date"], "reported_at")
    assert sorted(_values(generic, "location", "date", "total_cases")) == got


def test_innings_totals_count_each_ball_once(spark):
    rows = [
        {"id": 1, "inning": 1, "over": 0, "ball": 1, "total_runs": 4},
        {"id": 1, "inning": 1, "over": 0, "ball": 2, "total_runs": 1, "extras_type": "wides", "extra_runs": 1},
        {"id": 1, "inning": 1, "over": 0, "ball": 3, "total_runs": None, "is_wicket": 1, "dismissal_kind": "bowled"},
        {"id": 1, "inning": 3, "over": 0, "ball": 1, "total_runs": None},
    ]
    d = _deliveries(spark, rows + rows[:2])
    got = sorted(_values(cricket.innings_totals(d), "id", "inning", "runs", "wickets", "balls", "legal_balls"))
    assert got == [(1, 1, 5, 1, 3, 2), (1, 3, 0, 0, 1, 1)]


def test_innings_totals_count_alike_balls_of_all_overs_and_those_with_missing_numbers(spark):
    rows = [{"over": over, "total_runs": 2, "is_wicket": 1} for over in (*range(100), None)]
    rows += [{"over": None, "ball": None}, {"over": None, "ball": None, "total_runs": 3, "is_wicket": None, "extras_type": "noballs"}]
    d = _deliveries(spark, [{"id": 1, "inning": 1, **r} for r in rows] * 2 + [{"id": None, "inning": None, "is_wicket": None}] * 2)
    got = _values(cricket.innings_totals(d), "id", "inning", "runs", "wickets", "balls", "legal_balls")
    assert sorted(got, key=str) == [(1, 1, 205, 101, 103, 102), (None, None, 0, None, 1, 1)]


def test_season_deliveries_pads_matches_without_balls_and_drops_orphans(spark):
    m = _matches(spark, [{"id": 1, "date": "2010-04-01"}, {"id": 2, "date": "18/04/2008"}, {"id": 2, "date": "18/04/2008"}])
    d = _deliveries(spark, [{"id": 1, "ball": 1, "batsman": "A"}, {"id": 1, "ball": 2, "batsman": "B"},
                            {"id": 7, "ball": 1, "batsman": "C"}])
    got = sorted(_values(cricket.season_deliveries(m, d), "season", "batsman"), key=str)
    assert got == [(2010, "A"), (2010, "B"), (None, None), (None, None)]
    assert "id" not in cricket.season_deliveries(m, d).columns


# ------------------------------------------------------------------ text equality, dates


def test_text_equality_is_exact(spark):
    d = _deliveries(spark, [{"id": 1, "ball": i, "batsman": b} for i, b in enumerate(["Ana", "ana", "Ana ", "Aná", None])])
    assert _values(cricket.player_deliveries(d, "Ana"), "batsman") == ["Ana"]


@pytest.mark.parametrize(
    "text, fmt, want",
    [("2008-04-18", "yyyy-MM-dd", 2008), (" 2008-04-18 ", "yyyy-MM-dd", 2008), ("2008-4-18", "yyyy-MM-dd", None),
     ("2015-02-30", "yyyy-MM-dd", None), ("18/04/2008", "yyyy-MM-dd", None), ("18/04/2008", "dd/MM/yyyy", 2008),
     ("31/02/2008", "dd/MM/yyyy", None), ("TBC", "yyyy-MM-dd", None), ("", "yyyy-MM-dd", None),
     (None, "yyyy-MM-dd", None), ("2016-02-29", "yyyy-MM-dd", 2016), ("2015-02-29", "yyyy-MM-dd", None)],
)
def test_text_dates(spark, text, fmt, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(year_of("t", fmt)).first()[0] == want


def test_date_parse_failures_report_day_first_years(spark):
    m = _matches(spark, [{"id": 1, "date": "2010-04-01"}, {"id": 2, "date": "18/04/2008"}, {"id": 3, "date": "TBC"},
                         {"id": 4, "date": None}, {"id": 5, "date": " 2011-05-05"}])
    got = sorted(_values(cricket.match_date_parse_failures(m), "id", "dmy_year"))
    assert got == [(2, 2008), (3, None), (4, None)]


# ------------------------------------------------------------------ joins and views


def test_join_keeps_keys_once_and_suffixes_clashes(spark):
    left = spark.createDataFrame([("L", 1, "x"), (None, 2, "y"), ("L", 1, "z")], "k string, d int, a string")
    right = spark.createDataFrame([("L", 1, "r"), (None, 2, "s"), ("M", 1, "t")], "k string, d int, a string")
    joined = join_suffixed(left, right, ["k", "d"])
    assert joined.columns == ["k", "d", "a", "a_right"]
    assert sorted(tuple(r) for r in joined.collect()) == [("L", 1, "x", "r"), ("L", 1, "z", "r")]


def test_cases_with_vaccinations_multiplies_repeats(spark):
    c = _cases(spark, [{"location": "L", "date": D(2021, 1, 1)}] * 2 + [{"location": "M", "date": D(2021, 1, 1)}])
    v = _vaccinations(spark, [{"location": "L", "date": D(2021, 1, 1), "new_vaccinations": str(i)} for i in range(3)]
                      + [{"location": "M ", "date": D(2021, 1, 1)}])
    joined = epidemic.cases_with_vaccinations(c, v)
    assert joined.count() == 6
    assert joined.columns[:2] == ["location", "date"] and "iso_code_right" in joined.columns


def test_view_can_be_replaced(spark):
    store_view(spark.createDataFrame([(1,)], "a int"), "tallyspark_test_view")
    store_view(spark.createDataFrame([(2,), (3,)], "a int"), "tallyspark_test_view")
    assert sorted(r[0] for r in read_view(spark, "tallyspark_test_view").collect()) == [2, 3]


def test_continent_peak_view_reads_back_the_stored_peaks(spark):
    c = _cases(spark, [{"location": "L", "continent": "Asia", "date": D(2021, 1, 1), "total_cases": 3.0},
                       {"location": "Asia", "continent": None, "date": D(2021, 1, 1), "total_cases": 99.0}])
    got = epidemic.continent_peak_view(c, "tallyspark_test_peaks")
    assert _values(got, "continent", "peak_cases") == [("Asia", 3.0)]
    assert _values(spark.table("tallyspark_test_peaks"), "continent") == ["Asia"]


# ------------------------------------------------------------------ profiles


def test_null_counts_count_nan_and_not_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "f double, s string")
    assert dict(_values(null_counts(df), "column_name", "n_nulls")) == {"f": 2, "s": 1}


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], MATCHES)
    counts = null_counts(empty)
    assert counts.count() == 17 and set(_values(counts, "n_nulls")) == {0}
    assert _values(shape(empty), "n_rows", "n_columns") == [(0, 17)]
    assert _values(column_listing(empty), "ordinal", "column_name")[:3] == [(0, "id"), (1, "city"), (2, "date")]


def test_preview_is_deterministic_under_repartitioning(spark):
    d = _deliveries(spark, [{"id": i % 7, "ball": i, "batsman": chr(65 + i % 5)} for i in range(60)])
    first = [tuple(r) for r in cricket.preview(d).collect()]
    again = [tuple(r) for r in cricket.preview(d.repartition(5)).collect()]
    assert first == again and len(first) == 5
    assert [r[0] for r in first] == [0] * 5


def test_team_name_variants_groups_case_and_spaces_only(spark):
    m = _matches(spark, [
        {"id": 1, "team1": "Kings", "team2": "kings ", "toss_winner": "Kings", "winner": "Royals"},
        {"id": 2, "team1": "Royals", "team2": "Kings XI", "toss_winner": "Royals", "winner": None},
    ])
    got = _values(cricket.team_name_variants(m), "normal_name", "spelling", "n")
    assert got == [("kings", "Kings", 2), ("kings", "kings ", 1)]


def test_unmatched_vaccination_locations_suggest_a_close_match(spark):
    c = _cases(spark, [{"location": "Chad", "date": D(2021, 1, 1)}])
    v = _vaccinations(spark, [{"location": loc, "date": D(2021, 1, 1)} for loc in ["Chad", "CHAD", "Chad ", "Mali", "CHAD"]])
    got = sorted(_values(epidemic.unmatched_vaccination_locations(c, v), "location", "n_rows", "close_match"))
    assert got == [("CHAD", 2, "Chad"), ("Chad ", 1, "Chad"), ("Mali", 1, None)]


def test_vaccination_conflicts_ignore_identical_repeats(spark):
    v = _vaccinations(spark, [
        {"location": "L", "date": D(2021, 1, 1), "new_vaccinations": "1"},
        {"location": "L", "date": D(2021, 1, 1), "new_vaccinations": "1"},
        {"location": "L", "date": D(2021, 1, 2), "new_vaccinations": "1"},
        {"location": "L", "date": D(2021, 1, 2), "new_vaccinations": None},
        {"location": "L", "date": D(2021, 1, 2), "new_vaccinations": None},
    ])
    got = _values(epidemic.vaccination_report_conflicts(v), "date", "n_rows", "n_distinct")
    assert got == [(D(2021, 1, 2), 3, 2)]


def test_share_of_an_empty_selection_has_no_rows(spark):
    d = _deliveries(spark, [{"id": 1, "ball": 1, "batsman": "P"}])
    assert share(d.where(F.lit(False)), "dismissal_kind").count() == 0
    assert cricket.player_dismissal_share(d, "P").count() == 0


def test_schema_types_of_outputs(spark):
    m = _matches(spark, [{"id": 1, "date": "2010-04-01"}])
    assert dict(cricket.matches_with_season(m).dtypes)["season"] == "bigint"
    assert isinstance(cricket.match_count(m).schema["n_matches"].dataType, T.LongType)


# ------------------------------------------------------------------ bowling, batting, points, continent rates


def test_bowler_wickets_credit_only_bowler_dismissals_and_count_balls_once(spark):
    rows = [
        {"id": 1, "ball": 1, "bowler": "X", "dismissal_kind": "bowled", "is_wicket": 1},
        {"id": 1, "ball": 2, "bowler": "X", "dismissal_kind": "run out", "is_wicket": 1},
        {"id": 1, "ball": 3, "bowler": "X", "dismissal_kind": "caught and bowled", "is_wicket": 1},
        {"id": 1, "ball": 4, "bowler": "Y", "extras_type": "wides"},
    ]
    d = _deliveries(spark, rows + rows[:1])
    assert _values(cricket.bowler_wickets(d), "bowler", "wickets", "n_balls") == [("X", 2, 3), ("Y", 0, 1)]


def test_strike_rate_excludes_wides_but_not_no_balls(spark):
    rows = [
        {"id": 1, "ball": 1, "batsman": "A", "batsman_runs": 4},
        {"id": 1, "ball": 2, "batsman": "A", "batsman_runs": 0, "extras_type": "wides"},
        {"id": 1, "ball": 3, "batsman": "A", "batsman_runs": 6, "extras_type": "noballs"},
        {"id": 1, "ball": 4, "batsman": "A", "batsman_runs": 0},
        {"id": 1, "ball": 5, "batsman": "B", "batsman_runs": 0, "extras_type": "wides"},
    ]
    d = _deliveries(spark, rows + rows[:1])
    got = _values(cricket.batsman_strike_rate(d), "batsman", "runs", "balls_faced", "strike_rate")
    assert got == [("A", 10, 3, 10 / 3 * 100), ("B", 0, 0, None)]
    assert _values(cricket.batsman_strike_rate(d, min_balls=1), "batsman") == ["A"]


def test_points_table_counts_both_team_columns(spark):
    m = _matches(spark, [
        {"id": 1, "date": "2010-04-01", "team1": "A", "team2": "B", "winner": "A"},
        {"id": 2, "date": "2010-04-02", "team1": "B", "team2": "C", "winner": None},
        {"id": 3, "date": "2010-04-03", "team1": "C", "team2": "A", "winner": "a"},
        {"id": 4, "date": "TBC", "team1": "A", "team2": "B", "winner": "A"},
        {"id": 1, "date": "2010-04-01", "team1": "A", "team2": "B", "winner": "A"},
    ])
    got = _values(cricket.season_points_table(m), "team", "played", "won", "lost", "no_result")
    assert got == [("A", 2, 2, 0, 0), ("B", 2, 0, 1, 1), ("C", 2, 0, 1, 1)]


def test_toss_decision_win_rate_compares_names_exactly(spark):
    m = _matches(spark, [
        {"id": 1, "toss_decision": "bat", "toss_winner": "A", "winner": "A"},
        {"id": 1, "toss_decision": "bat", "toss_winner": "A", "winner": "A"},
        {"id": 2, "toss_decision": "bat", "toss_winner": "A", "winner": "a "},
        {"id": 3, "toss_decision": "bat", "toss_winner": "A", "winner": "B"},
        {"id": 4, "toss_decision": "field", "toss_winner": "A", "winner": None},
    ])
    got = _values(cricket.toss_decision_win_rate(m), "toss_decision", "n_matches", "n_toss_winner_won", "win_pct")
    assert got == [("bat", 4, 2, 50.0)]


def test_venue_toss_advantage_counts_decided_matches(spark):
    m = _matches(spark, [
        {"id": 1, "venue": "G", "toss_winner": "A", "winner": "A"},
        {"id": 2, "venue": "G", "toss_winner": "A", "winner": "B"},
        {"id": 3, "venue": "G", "toss_winner": "A", "winner": None},
        {"id": 4, "venue": "H", "toss_winner": "B", "winner": "b "},
        {"id": 1, "venue": "G", "toss_winner": "A", "winner": "A"},
    ])
    got = _values(cricket.venue_toss_advantage(m), "venue", "n_matches", "n_toss_winner_won", "win_pct")
    assert got == [("G", 2, 1, 50.0), ("H", 1, 1, 100.0)]


def test_continent_death_rate_uses_latest_country_reports(spark):
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    c = _cases(spark, [
        {"location": "L", "continent": "Asia", "date": D(2021, 1, 1), "new_cases": 100.0, "new_deaths": "9", "reported_at": t0},
        {"location": "L", "continent": "Asia", "date": D(2021, 1, 1), "new_cases": 200.0, "new_deaths": " 4.0 ", "reported_at": t1},
        {"location": "M", "continent": "Asia", "date": D(2021, 1, 1), "new_cases": 50.0, "new_deaths": "n/a", "reported_at": t0},
        {"location": "Asia", "continent": None, "date": D(2021, 1, 1), "new_cases": 999.0, "new_deaths": "99", "reported_at": t0},
        {"location": "K", "continent": "Europe", "date": D(2021, 1, 1), "new_cases": 0.0, "new_deaths": "1", "reported_at": t0},
    ])
    got = _values(epidemic.death_rate_by_continent(c), "continent", "total_cases", "total_deaths", "death_pct")
    assert got == [("Asia", 250.0, 4, 1.6), ("Europe", 0.0, 1, None)]


def test_catalog_view_reads_a_catalog_table(spark, scratch):
    spark.createDataFrame([("Asia", 3.0), ("Asia", 5.0), ("Africa", 1.0)], "continent string, total_cases double") \
        .write.option("path", f"{scratch}/peaks_table").saveAsTable("tallyspark_test_cases")
    store_catalog_view(spark, "tallyspark_test_catalog_view",
                       "SELECT continent, max(total_cases) AS peak_cases FROM tallyspark_test_cases GROUP BY continent")
    store_catalog_view(spark, "tallyspark_test_catalog_view",
                       "SELECT continent, min(total_cases) AS peak_cases FROM tallyspark_test_cases GROUP BY continent")
    got = sorted(tuple(r) for r in read_view(spark, "tallyspark_test_catalog_view").collect())
    assert got == [("Africa", 1.0), ("Asia", 3.0)]


def test_bowler_economy_charges_wides_and_no_balls_but_not_byes(spark):
    rows = [
        {"id": 1, "ball": 1, "bowler": "X", "batsman_runs": 4},
        {"id": 1, "ball": 2, "bowler": "X", "extras_type": "wides", "extra_runs": 1},
        {"id": 1, "ball": 3, "bowler": "X", "batsman_runs": 2, "extras_type": "noballs", "extra_runs": 1},
        {"id": 1, "ball": 4, "bowler": "X", "extras_type": "byes", "extra_runs": 4},
        {"id": 1, "ball": 5, "bowler": "X", "batsman_runs": None},
        {"id": 1, "ball": 6, "bowler": "Y", "extras_type": "wides", "extra_runs": 5},
    ]
    d = _deliveries(spark, rows + rows[:2])
    got = _values(cricket.bowler_economy(d), "bowler", "runs_conceded", "legal_balls", "economy")
    assert got == [("X", 8, 3, 16.0), ("Y", 5, 0, None)]
    # A parameter, not a cap: bowlers below the minimum are left out, nothing else changes.
    assert _values(cricket.bowler_economy(d, min_balls=1), "bowler") == ["X"]


# ------------------------------------------------------------------ one key holding most of the table


def test_heavily_copied_keys_still_count_once(spark):
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    hot_report = {"location": "L", "continent": "C", "date": D(2021, 1, 2), "new_cases": 5.0, "total_cases": 9.0,
                  "reported_at": t0}
    reports = [hot_report] * 3000 + [
        {"location": "L", "continent": "C", "date": D(2021, 1, 1), "new_cases": 4.0, "total_cases": 4.0, "reported_at": t0},
        {**hot_report, "new_cases": 7.0, "total_cases": 11.0, "reported_at": t1},
        {"location": "M", "continent": "C", "date": D(2021, 1, 1), "new_cases": 1.0, "total_cases": 1.0, "reported_at": t0},
    ]
    c = _cases(spark, reports).repartition(7)
    assert sorted(_values(epidemic.latest_reports(c), "location", "date", "new_cases")) == [
        ("L", D(2021, 1, 1), 4.0), ("L", D(2021, 1, 2), 7.0), ("M", D(2021, 1, 1), 1.0)]
    assert _values(epidemic.continent_case_totals(c), "continent", "total_cases", "n_locations") == [("C", 12.0, 2)]

    hot_ball = {"id": 1, "inning": 1, "over": 0, "ball": 1, "bowler": "X", "batsman": "A", "batsman_runs": 4,
                "total_runs": 4, "is_wicket": 1, "dismissal_kind": "bowled"}
    balls = [hot_ball] * 3000 + [{"id": 1, "inning": 1, "over": 0, "ball": 2, "bowler": "X", "batsman": "A",
                                  "batsman_runs": 1, "total_runs": 1}]
    d = _deliveries(spark, balls).repartition(7)
    assert _values(cricket.innings_totals(d), "runs", "wickets", "balls") == [(5, 1, 2)]
    assert _values(cricket.bowler_wickets(d), "bowler", "wickets", "n_balls") == [("X", 1, 2)]
    assert _values(cricket.batsman_strike_rate(d), "batsman", "runs", "balls_faced") == [("A", 5, 2)]


def test_typed_jobs_write_what_they_reject(spark, scratch):
    # Made-up reports; one has a count that is no number, one has a number with a line break behind it.
    base = {"iso_code": "X", "continent": "C", "location": "L", "reported_at": dt.datetime(2021, 1, 2)}
    texts = ["12", "n/a", "12\n", None]
    rows = [base | {"date": dt.date(2021, 1, 1 + i), "total_deaths": t} for i, t in enumerate(texts)]
    spark.createDataFrame([tuple(r.get(f) for f in DAILY_CASES.fieldNames()) for r in rows], DAILY_CASES).write.parquet(f"{scratch}/in/daily_cases.parquet")
    kept = jobs.daily_cases_typed(spark, f"{scratch}/in", f"{scratch}/out")
    rejected = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(r["date"].day for r in kept.collect()) == [1, 4]
    assert sorted(r["date"].day for r in rejected.collect()) == [2, 3]


def test_running_doses_multiply_repeated_reports(spark):
    # Made-up reports: two case rows and two dose rows on the first day, a missing dose on the second.
    day = lambda n: dt.date(2021, 1, n)
    cases = spark.createDataFrame([("C", "L", day(n), 100.0) for n in (1, 1, 2, 3)], "continent string, location string, date date, population double")
    doses = spark.createDataFrame([("L", day(1), "5"), ("L", day(1), "7"), ("L", day(2), None), ("L", day(3), "1"), ("L", day(4), "9")], "location string, date date, new_vaccinations string")
    got = sorted((r["date"].day, r["cumulative_vaccinations"]) for r in epidemic.cumulative_vaccinations(cases, doses).collect())
    assert got == [(1, 24)] * 4 + [(2, 24), (3, 25)]


def test_revisions_compare_the_first_and_the_last_report(spark):
    at = lambda n: dt.datetime(2021, 2, n)
    report = lambda day, when, n, deaths: {"location": "L", "date": D(2021, 1, day), "reported_at": at(when), "new_cases": n, "new_deaths": deaths}
    rows = [report(1, 1, 5.0, "1"), report(1, 2, 99.0, "9"), report(1, 3, 3.0, " 2.0 "), report(2, 1, None, "1"), report(2, 2, 4.0, "1"),
            report(3, 1, 7.0, None), report(3, 2, 7.0, "n/a"), report(4, 1, 1.0, "1")]
    got = _values(epidemic.report_revisions(_cases(spark, rows + rows[:3])), "n_days", "n_reissued", "n_revised", "revised_pct",
                  "cases_change", "deaths_change", "largest_cases_change")
    assert got == [(4, 3, 2, 50.0, -2.0, 1, 2.0)]


def test_positivity_counts_days_with_both_figures(spark):
    # 2021-01-04 is a Monday.
    cases = _cases(spark, [{"location": "Le Lo", "date": D(2021, 1, n), "new_cases": c} for n, c in ((3, 1.0), (4, 2.0), (5, None), (6, 3.0), (7, 9.0))])
    tests = [("LE LO ", D(2021, 1, n), t, dt.datetime(2021, 2, when)) for n, t, when in
             ((3, "0", 1), (4, "99", 1), (4, "10", 2), (4, "10", 2), (5, "5", 1), (6, "10.9", 1), (7, "n/a", 1))]
    reports = spark.createDataFrame(tests, "location string, date date, new_tests string, reported_at timestamp")
    got = _values(epidemic.test_positivity_weekly(cases, reports), "week_start", "n_days", "new_cases", "new_tests", "positivity_pct")
    assert sorted(got) == [(D(2020, 12, 28), 1, 1.0, 0, None), (D(2021, 1, 4), 2, 5.0, 20, 25.0)]


def test_phases_split_the_innings_at_the_sixth_and_fifteenth_over(spark):
    balls = [{"id": 1, "over": o, "total_runs": r, "is_wicket": w, "extras_type": e} for o, r, w, e in
             ((0, 1, 0, None), (5, None, 1, "byes"), (6, 4, 0, "wides"), (14, 2, 0, None), (15, 6, 0, "noballs"))]
    other = [{"id": 1, "inning": 3, "total_runs": 9}, {"id": 2, "total_runs": 9}, {"id": 3, "total_runs": 9}]
    matches = _matches(spark, [{"id": 1, "date": "2015-04-01"}] * 2 + [{"id": 2, "date": "TBC"}])
    got = _values(cricket.runs_by_innings_phase(matches, _deliveries(spark, balls + balls[:2] + other)), "season", "phase", "runs", "wickets", "legal_balls", "runs_per_over")
    assert got == [(2015, "opening", 1, 1, 2, 3.0), (2015, "middle", 6, 0, 1, 36.0), (2015, "final", 6, 0, 0, None)]
