"""Physical plans: filters and column pruning reach the Parquet scan, rankings plan as top-k or
per-key limits, balls are aggregated before they meet matches, and no job evaluates Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallyspark import jobs
from tallyspark.__main__ import job_names
from tallyspark.plans import cricket, epidemic, scorecards
from tallyspark.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Jobs that write files or run streams before returning; their plans are a scan of what they wrote.
WRITING = {"daily_cases_typed", "daily_vaccinations_typed", "daily_cases_latest_stream", "innings_totals_stream", "clean_balls",
           "country_days", "case_report_history", "side_strengths"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str) -> list[str]:
    """The detail blocks of every Parquet scan in a formatted plan."""
    return [b for b in re.split(r"\n(?=\(\d+\) )", plan) if b.startswith("(") and "Scan parquet" in b.splitlines()[0]]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", [n for n in job_names() if n not in WRITING])
def test_no_job_evaluates_python(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_player_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(cricket.player_deliveries(read_table(spark, data_dir, "deliveries"), "Some Name"))
    assert "EqualTo(batsman,Some Name)" in plan


def test_not_equal_filter_that_keeps_nulls_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.venue_mode_not_runs(spark, data_dir))
    for block in scans(plan):
        assert "Not(EqualNullSafe(result,runs))" in block
        assert "ReadSchema: struct<venue:string,result:string>" in block


def test_country_peaks_read_three_columns_and_push_the_country_filter(spark, data_dir):
    plan = plan_of(jobs.peak_cases_by_country(spark, data_dir))
    (block,) = scans(plan)
    assert "IsNotNull(continent)" in block
    assert "ReadSchema: struct<continent:string,location:string,total_cases:double>" in block


@pytest.mark.parametrize("name", ["top_run_scorers", "top_award_winners", "matches_preview", "deliveries_preview"])
def test_rankings_plan_as_top_k_without_a_full_sort(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan.replace("TakeOrderedAndProject", "")


def test_latest_report_limits_each_key_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.daily_cases_latest(spark, data_dir))
    tree = plan.split("\n\n")[0]
    lines = [ln.strip(" :+-") for ln in tree.splitlines()]
    limits = [i for i, ln in enumerate(lines) if ln.startswith("WindowGroupLimit")]
    exchanges = [i for i, ln in enumerate(lines) if ln.startswith("Exchange")]
    assert len(limits) == 2 and limits[0] < exchanges[0] < limits[1]


@pytest.mark.parametrize("name", ["runs_per_season", "runs_per_match", "season_top_scorer",
                                  "batting_team_runs_per_season", "approx_batsmen_per_season"])
def test_balls_are_aggregated_per_match_before_the_join(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    tree = plan.split("\n\n")[0].splitlines()
    # Below the join, the deliveries scan feeds an aggregation before reaching it.
    join_at = next(i for i, ln in enumerate(tree) if "Join" in ln)
    below = tree[join_at + 1:]
    agg_rows = [i for i, ln in enumerate(below) if "HashAggregate" in ln or "ObjectHashAggregate" in ln]
    assert agg_rows, "no aggregation below the join"
    assert "Scan parquet" in plan


def _exchanges_fed_by_partial_aggregates(plan: str) -> bool:
    """Every shuffle in the plan's tree reads the output of a map-side (partial) aggregation."""
    lines = [ln.strip(" :+-") for ln in plan.split("\n\n")[0].splitlines()]
    return all(lines[i + 1].startswith("HashAggregate") for i, ln in enumerate(lines) if ln.startswith("Exchange"))


def test_innings_shuffle_carries_only_the_ball_key_and_measures(spark, data_dir):
    plan = plan_of(jobs.innings_totals(spark, data_dir))
    (block,) = scans(plan)
    assert "ReadSchema: struct<id:bigint,inning:bigint,over:bigint,ball:bigint,total_runs:bigint," \
           "is_wicket:bigint,extras_type:string>" in block
    assert _exchanges_fed_by_partial_aggregates(plan)


def test_balls_that_differ_in_their_over_alone_are_shuffled_as_one_row(spark, data_dir):
    shuffled = re.findall(r"hashpartitioning\((.*?), \d+\)", plan_of(jobs.innings_totals(spark, data_dir)))
    assert len(shuffled) == 2 and not any("over#" in columns for columns in shuffled)


@pytest.mark.parametrize("name", ["vaccination_report_conflicts", "deliveries_dedup", "matches_dedup"])
def test_copies_collapse_before_every_shuffle(spark, data_dir, name):
    assert _exchanges_fed_by_partial_aggregates(plan_of(getattr(jobs, name)(spark, data_dir)))


def test_running_dose_totals_filter_countries_at_the_scan(spark, data_dir):
    plan = plan_of(epidemic.cumulative_vaccinations(read_table(spark, data_dir, "daily_cases"),
                                                    read_table(spark, data_dir, "daily_vaccinations")))
    cases_scan = [b for b in scans(plan) if "continent" in b and "population" in b]
    assert cases_scan and "IsNotNull(continent)" in cases_scan[0]


def test_null_profile_is_one_pass(spark, data_dir):
    plan = plan_of(jobs.deliveries_null_counts(spark, data_dir))
    assert len(scans(plan)) == 1


@pytest.mark.parametrize("name", [n for n in job_names() if n not in WRITING])
def test_no_job_pairs_rows_without_a_key(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["deliveries_dedup", "batting_scorecards", "batting_averages"])
def test_whole_balls_are_shuffled_only_if_their_hash_repeats(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    tree = [ln.lstrip(" :+-") for ln in plan.split("\n\n")[0].splitlines()]
    union = next(i for i, ln in enumerate(tree) if ln.startswith("Union"))
    join = next(i for i, ln in enumerate(tree) if i > union and "Join" in ln)
    assert not any(ln.startswith("Exchange") for ln in tree[union:join])
    assert tree[join].startswith("BroadcastHashJoin")


@pytest.mark.parametrize("name", ["deliveries_dedup", "batting_averages", "batsman_against_bowler"])
def test_copies_of_balls_are_looked_for_by_over(spark, data_dir, name):
    hashed = re.findall(r"xxhash64\(([^()]*)\)", plan_of(getattr(jobs, name)(spark, data_dir)))
    assert {re.sub(r"#\d+L?", "", columns) for columns in hashed} == {"id, inning, over, 42"}


def test_copies_of_unmatched_balls_are_looked_for_among_these_alone(spark, data_dir):
    tables = [read_table(spark, data_dir, name) for name in ("matches", "deliveries", "side_renames")]
    _, unmatched = scorecards.clean_balls(*tables)
    assert not any("deliveries.parquet" in block for block in scans(plan_of(unmatched)))


def test_scorecards_add_up_balls_by_hash(spark, data_dir):
    plan = plan_of(jobs.batting_scorecards(spark, data_dir))
    assert any("partial_min(" in block and "HashAggregate" in block.splitlines()[0] for block in plan.split("\n\n")[1:])


def test_player_ratings_broadcast_no_players(spark, data_dir):
    assert "Broadcast" not in plan_of(jobs.player_ratings(spark, data_dir))
