"""Every job against the DuckDB statement of the same result, on the sample tables.

Each job ``name`` in ``tallyspark.jobs`` has a ``NAME_SQL`` constant next to its
analysis in ``tallyspark.plans``. Both run over the same Parquet files and must
give the same multiset of rows and the same column names; jobs with a defined
order are also checked for it.
"""

from __future__ import annotations

import pytest

from tallyspark import jobs
from tallyspark.__main__ import job_names
from tallyspark.plans import countries, cricket, epidemic, scorecards, sides
from tests.compare import assert_ordered, assert_same_multiset, duckdb_over, spark_rows, sql_rows

# name -> order keys as (column, descending); None when the order is open.
ORDERED: dict[str, list[tuple[str, bool]] | None] = {
    "cases_scan": None,
    "cases_timeline": [("location", False), ("date", False)],
    "fatality_rate_daily": [("location", False), ("date", False)],
    "fatality_rate_location": [("date", False)],
    "infection_rate_location": [("date", False)],
    "peak_infection_rate": [("infected_pct", True), ("location", False), ("population", False)],
    "peak_deaths_by_country": [("peak_deaths", True), ("location", False)],
    "peak_cases_by_country": [("peak_cases", True), ("location", False)],
    "peak_cases_by_continent": [("peak_cases", True), ("continent", False)],
    "continent_peak_view": None,
    "global_totals": None,
    "country_fatality_ratio": [("fatality_pct", True), ("location", False)],
    "cases_with_vaccinations": None,
    "cumulative_vaccinations": [("location", False), ("date", False)],
    "vaccinated_pct_rolling": [("location", False), ("date", False)],
    "daily_cases_latest": None,
    "cases_downward_corrections": None,
    "continent_case_totals": [("total_cases", True), ("continent", False)],
    "weekly_new_cases": None,
    "seven_day_average_cases": None,
    "peak_new_cases_day": [("peak_new_cases", True), ("location", False)],
    "daily_cases_null_counts": None,
    "daily_vaccinations_null_counts": None,
    "numeric_text_losses": None,
    "vaccination_report_conflicts": None,
    "unmatched_vaccination_locations": None,
    "daily_cases_typed": None,
    "daily_vaccinations_typed": None,
    "daily_cases_latest_stream": None,
    "innings_totals_stream": None,
    "matches_preview": None,
    "deliveries_preview": None,
    "matches_null_counts": None,
    "deliveries_null_counts": None,
    "matches_shape": None,
    "deliveries_shape": None,
    "matches_columns": [("ordinal", False)],
    "deliveries_columns": [("ordinal", False)],
    "match_count": None,
    "distinct_cities": None,
    "distinct_teams": None,
    "matches_with_season": None,
    "matches_per_season": [("season", False)],
    "season_row_counts": [("season", False)],
    "season_deliveries": None,
    "runs_per_season": [("season", False)],
    "runs_per_match": [("season", False)],
    "toss_wins_by_team": [("n", True), ("team", False)],
    "toss_decision_by_season": [("season", False), ("toss_decision", False)],
    "result_counts": [("n", True), ("result", False)],
    "venue_mode_not_runs": [("venue", False)],
    "venue_mode_not_wickets": [("venue", False)],
    "winner_mode_not_runs": [("winner", False)],
    "winner_mode_not_wickets": [("winner", False)],
    "toss_winner_won_counts": [("toss_winner_won", False)],
    "player_deliveries": None,
    "player_dismissal_share": [("n", True), ("dismissal_kind", False)],
    "player_dismissals": [("n", True), ("dismissal_kind", False)],
    "top_run_scorers": [("runs", True), ("batsman", False)],
    "top_award_winners": [("n", True), ("player", False)],
    "match_date_parse_failures": None,
    "deliveries_orphans": None,
    "matches_without_deliveries": None,
    "team_appearances": [("n_matches", True), ("team", False)],
    "team_win_counts": [("n", True), ("team", False)],
    "venue_match_counts": [("n", True), ("venue", False)],
    "season_top_scorer": [("season", False), ("batsman", False)],
    "batting_team_runs_per_season": [("season", False), ("runs", True), ("batting_team", False)],
    "toss_decision_win_rate": [("toss_decision", False)],
    "innings_totals": None,
    "extras_by_type": [("extra_runs", True), ("extras_type", False)],
    "season_award_mode": [("season", False), ("player", False)],
    "team_name_variants": [("normal_name", False), ("spelling", False)],
    "matches_dedup": None,
    "deliveries_dedup": None,
    "bowler_wickets": [("wickets", True), ("bowler", False)],
    "batsman_strike_rate": [("strike_rate", True), ("batsman", False)],
    "venue_toss_advantage": [("venue", False)],
    "season_points_table": [("season", False), ("won", True), ("team", False)],
    "death_rate_by_continent": [("death_pct", True), ("continent", False)],
    "bowler_economy": [("economy", False), ("bowler", False)],
    "report_revisions": None,
    "test_positivity_weekly": None,
    "runs_by_innings_phase": [("season", False)],
    "head_to_head": None,
    "batting_scorecards": None,
    "batting_averages": [("average", True), ("player", False)],
    "batsman_against_bowler": None,
    "chase_win_rates": None,
    "match_result_audit": None,
    "clean_balls": None,
    "country_days": None,
    "vaccination_coverage_latest": [("coverage_pct", True), ("location", False)],
    "fatality_by_coverage": [("coverage_from", False)],
    "rollup_reconciliation": None,
    "case_waves": None,
    "death_delays": None,
    "case_report_history": None,
}

# Streaming jobs end in the same table as their batch counterparts.
SAME_AS = {"daily_cases_latest_stream": "daily_cases_latest", "innings_totals_stream": "innings_totals"}


def sql_for(name: str) -> str:
    const = f"{SAME_AS.get(name, name).upper()}_SQL"
    for module in (epidemic, cricket, countries, scorecards, sides):
        if hasattr(module, const):
            return getattr(module, const)
    raise KeyError(const)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, duckdb_over(data_dir)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_job_matches_sql(spark, sample, name):
    data_dir, con = sample
    df = getattr(jobs, name)(spark, data_dir)
    got_cols, got = spark_rows(df)
    want_cols, want = sql_rows(con, sql_for(name))
    assert got_cols == want_cols
    assert_same_multiset(got, want)
    keys = ORDERED[name]
    if keys:
        assert_ordered(got, got_cols, keys)


def test_every_job_is_checked():
    # The others are compared with exact answers in tests of their own.
    without_statement = {
        "approx_batsmen_per_season", "approx_innings_runs_median", "side_strengths", "player_ratings", "case_forecast",
    }
    assert set(job_names()) - without_statement == set(ORDERED)
