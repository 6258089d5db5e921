"""Every analysis as a job of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``daily_cases``, ``daily_vaccinations``, ``vaccination_reports``, ``rollup_members``, ``matches``, ``deliveries``, ``side_renames``). Each
job reads what it needs and returns a lazy DataFrame; nothing runs until the
caller acts on it. Jobs that write tables or keep streaming state put them
in a fresh folder under ``spark.checkpoint.dir`` (see ``tallyspark.session``).

Parameterised analyses (one location, one player, top k) use their default
parameters here: the most-reported location, the batsman who faced the most
balls, and k = 10. Call the functions in ``tallyspark.plans`` directly to
choose others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import countries, cricket, epidemic, ratings, scorecards, sides
from tallyspark.session import run_dir
from tallyspark.sources.stored import stored
from tallyspark.sources.tables import read_table, table_path
from tallyspark.streaming.innings import read_innings_totals, start_innings_totals
from tallyspark.streaming.latest_reports import read_latest_reports, start_latest_reports


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_cases")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_vaccinations")


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matches")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


# ---------------------------------------------------------------- epidemic reports


def cases_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case report, unchanged."""
    return epidemic.cases_scan(_cases(spark, data_dir))


def cases_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core daily measures by location then date."""
    return epidemic.cases_timeline(_cases(spark, data_dir))


def fatality_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 cases on every report."""
    return epidemic.fatality_rate_daily(_cases(spark, data_dir))


def fatality_rate_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 cases for the most-reported location, by date."""
    return epidemic.fatality_rate_location(_cases(spark, data_dir))


def infection_rate_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per 100 people for the most-reported location, by date."""
    return epidemic.infection_rate_location(_cases(spark, data_dir))


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cases and infection rate per location and population value."""
    return epidemic.peak_infection_rate(_cases(spark, data_dir))


def peak_deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak converted death count per country."""
    return epidemic.peak_deaths_by_country(_cases(spark, data_dir))


def peak_cases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak cumulative cases per country."""
    return epidemic.peak_cases_by_country(_cases(spark, data_dir))


def peak_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single-country case count per continent."""
    return epidemic.peak_cases_by_continent(_cases(spark, data_dir))


def continent_peak_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-continent peaks stored as a view and read back."""
    return epidemic.continent_peak_view(_cases(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed new cases and deaths over all country reports."""
    return epidemic.global_totals(_cases(spark, data_dir))


def country_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak deaths per 100 peak cases per country."""
    return epidemic.country_fatality_ratio(_cases(spark, data_dir))


def cases_with_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports paired with vaccination reports of the same location and day."""
    return epidemic.cases_with_vaccinations(_cases(spark, data_dir), _vaccinations(spark, data_dir))


def cumulative_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running dose totals per country over the joined reports."""
    return epidemic.cumulative_vaccinations(_cases(spark, data_dir), _vaccinations(spark, data_dir))


def vaccinated_pct_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running dose totals per 100 people."""
    return epidemic.vaccinated_pct_rolling(_cases(spark, data_dir), _vaccinations(spark, data_dir))


def daily_cases_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report per location and day."""
    return epidemic.latest_reports(_cases(spark, data_dir))


def cases_downward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose cumulative cases fall below the earlier peak."""
    return epidemic.cases_downward_corrections(_cases(spark, data_dir))


def continent_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """True continent totals of new cases over the latest country reports."""
    return epidemic.continent_case_totals(_cases(spark, data_dir))


def weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases per location and calendar week."""
    return epidemic.weekly_new_cases(_cases(spark, data_dir))


def seven_day_average_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of new cases."""
    return epidemic.seven_day_average_cases(_cases(spark, data_dir))


def peak_new_cases_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of most new cases per country."""
    return epidemic.peak_new_cases_day(_cases(spark, data_dir))


def daily_cases_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the case reports."""
    return epidemic.daily_cases_null_counts(_cases(spark, data_dir))


def daily_vaccinations_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the vaccination reports."""
    return epidemic.daily_vaccinations_null_counts(_vaccinations(spark, data_dir))


def numeric_text_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What integer conversion of each text count would lose."""
    return epidemic.numeric_text_losses(_cases(spark, data_dir), _vaccinations(spark, data_dir))


def vaccination_report_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days with conflicting vaccination reports."""
    return epidemic.vaccination_report_conflicts(_vaccinations(spark, data_dir))


def unmatched_vaccination_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination location names missing from the case reports."""
    return epidemic.unmatched_vaccination_locations(_cases(spark, data_dir), _vaccinations(spark, data_dir))


def _write_typed(typed: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return typed.sparkSession.read.parquet(f"{out_dir}/typed")


def daily_cases_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write case reports with integer death counts to ``out_dir/typed`` and rejects to ``out_dir/quarantine``.

    Returns the typed table as written. ``out_dir`` defaults to a fresh
    folder under the shared checkpoint folder.
    """
    typed, quarantine = epidemic.daily_cases_typed(_cases(spark, data_dir))
    return _write_typed(typed, quarantine, out_dir or run_dir(spark, "daily_cases_typed"))


def daily_vaccinations_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write vaccination reports with integer counts to ``out_dir/typed`` and rejects to ``out_dir/quarantine``."""
    typed, quarantine = epidemic.daily_vaccinations_typed(_vaccinations(spark, data_dir))
    return _write_typed(typed, quarantine, out_dir or run_dir(spark, "daily_vaccinations_typed"))


# Files of a table that a stream takes at once, which bounds a micro-batch of a large table.
FILES_PER_BATCH = 200


def _stream_source(data_dir: str, name: str) -> str:
    """Where a stream finds table ``name``, whether that is a single file or a folder of part files.

    A stream takes a plain path for a folder. A pattern that only the table's own name fits works for both.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def daily_cases_latest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the case reports through the latest-report upsert and return the kept table.

    ``work_dir`` holds the stream's checkpoint and kept table; running again
    with the same ``work_dir`` resumes where the last run stopped.
    """
    work_dir = work_dir or run_dir(spark, "daily_cases_latest_stream")
    query = start_latest_reports(
        spark,
        _stream_source(data_dir, "daily_cases"),
        f"{work_dir}/kept",
        f"{work_dir}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        available_now=True,
    )
    query.awaitTermination()
    return read_latest_reports(spark, f"{work_dir}/kept")


def innings_totals_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the ball rows through the innings aggregation and return the kept totals."""
    work_dir = work_dir or run_dir(spark, "innings_totals_stream")
    query = start_innings_totals(
        spark,
        _stream_source(data_dir, "deliveries"),
        f"{work_dir}/kept",
        f"{work_dir}/checkpoint",
        files_per_batch=FILES_PER_BATCH,
        available_now=True,
    )
    query.awaitTermination()
    return read_innings_totals(spark, f"{work_dir}/kept")


# ---------------------------------------------------------------- cricket


def matches_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five match rows, the first in full-row sort order."""
    return cricket.preview(_matches(spark, data_dir))


def deliveries_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ball rows, the first in full-row sort order."""
    return cricket.preview(_deliveries(spark, data_dir))


def matches_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per match column."""
    return cricket.matches_null_counts(_matches(spark, data_dir))


def deliveries_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per ball column."""
    return cricket.deliveries_null_counts(_deliveries(spark, data_dir))


def matches_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the match table."""
    return cricket.matches_shape(_matches(spark, data_dir))


def deliveries_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the ball table."""
    return cricket.deliveries_shape(_deliveries(spark, data_dir))


def matches_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match column names in order."""
    return cricket.matches_columns(_matches(spark, data_dir))


def deliveries_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball column names in order."""
    return cricket.deliveries_columns(_deliveries(spark, data_dir))


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of match rows."""
    return cricket.match_count(_matches(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct host cities, missing included."""
    return cricket.distinct_cities(_matches(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first-listed teams."""
    return cricket.distinct_teams(_matches(spark, data_dir))


def matches_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows with their season."""
    return cricket.matches_with_season(_matches(spark, data_dir))


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per season."""
    return cricket.matches_per_season(_matches(spark, data_dir))


def season_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows per season."""
    return cricket.season_row_counts(_matches(spark, data_dir))


def season_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ball with its season."""
    return cricket.season_deliveries(_matches(spark, data_dir), _deliveries(spark, data_dir))


def runs_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total runs per season."""
    return cricket.runs_per_season(_matches(spark, data_dir), _deliveries(spark, data_dir))


def runs_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, runs and runs per match per season."""
    return cricket.runs_per_match(_matches(spark, data_dir), _deliveries(spark, data_dir))


def toss_wins_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tosses won per team."""
    return cricket.toss_wins_by_team(_matches(spark, data_dir))


def toss_decision_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toss decisions per season."""
    return cricket.toss_decision_by_season(_matches(spark, data_dir))


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per kind of result."""
    return cricket.result_counts(_matches(spark, data_dir))


def venue_mode_not_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent venue(s) where the result is not 'runs'."""
    return cricket.venue_mode_not_runs(_matches(spark, data_dir))


def venue_mode_not_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent venue(s) where the result is not 'wickets'."""
    return cricket.venue_mode_not_wickets(_matches(spark, data_dir))


def winner_mode_not_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent winner(s) where the result is not 'runs'."""
    return cricket.winner_mode_not_runs(_matches(spark, data_dir))


def winner_mode_not_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent winner(s) where the result is not 'wickets'."""
    return cricket.winner_mode_not_wickets(_matches(spark, data_dir))


def toss_winner_won_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the toss winner won the match."""
    return cricket.toss_winner_won_counts(_matches(spark, data_dir))


def player_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls faced by the batsman who faced the most."""
    return cricket.player_deliveries(_deliveries(spark, data_dir))


def player_dismissal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissal kinds on balls that batsman faced."""
    return cricket.player_dismissal_share(_deliveries(spark, data_dir))


def player_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How that batsman was actually dismissed."""
    return cricket.player_dismissals(_deliveries(spark, data_dir))


def top_run_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten batsmen with the most runs."""
    return cricket.top_run_scorers(_deliveries(spark, data_dir))


def top_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent players of the match."""
    return cricket.top_award_winners(_matches(spark, data_dir))


def match_date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows whose date is not ISO text."""
    return cricket.match_date_parse_failures(_matches(spark, data_dir))


def deliveries_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball match ids with no match row."""
    return cricket.deliveries_orphans(_matches(spark, data_dir), _deliveries(spark, data_dir))


def matches_without_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with no balls."""
    return cricket.matches_without_deliveries(_matches(spark, data_dir), _deliveries(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per team from both team columns."""
    return cricket.team_appearances(_matches(spark, data_dir))


def team_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins per team."""
    return cricket.team_win_counts(_matches(spark, data_dir))


def venue_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per venue."""
    return cricket.venue_match_counts(_matches(spark, data_dir))


def season_top_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top run scorer(s) per season."""
    return cricket.season_top_scorer(_matches(spark, data_dir), _deliveries(spark, data_dir))


def batting_team_runs_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls per batting side and season."""
    return cricket.batting_team_runs_per_season(_matches(spark, data_dir), _deliveries(spark, data_dir))


def toss_decision_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the toss winner won, per toss decision."""
    return cricket.toss_decision_win_rate(_matches(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets and balls per innings."""
    return cricket.innings_totals(_deliveries(spark, data_dir))


def extras_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balls and runs per kind of extra."""
    return cricket.extras_by_type(_deliveries(spark, data_dir))


def season_award_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent player(s) of the match per season."""
    return cricket.season_award_mode(_matches(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team spellings differing only in case or spaces."""
    return cricket.team_name_variants(_matches(spark, data_dir))


def matches_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct match row once."""
    return cricket.matches_dedup(_matches(spark, data_dir))


def deliveries_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ball row once."""
    return cricket.deliveries_dedup(_deliveries(spark, data_dir))


def approx_batsmen_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batsmen per season."""
    return cricket.approx_batsmen_per_season(_matches(spark, data_dir), _deliveries(spark, data_dir))


def approx_innings_runs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median innings total per season."""
    return cricket.approx_innings_runs_median(_matches(spark, data_dir), _deliveries(spark, data_dir))



def bowler_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wickets credited to each bowler."""
    return cricket.bowler_wickets(_deliveries(spark, data_dir))


def batsman_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per 100 balls faced per batsman."""
    return cricket.batsman_strike_rate(_deliveries(spark, data_dir))


def venue_toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the toss winner won, per venue."""
    return cricket.venue_toss_advantage(_matches(spark, data_dir))


def season_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, lost and no result per season and side."""
    return cricket.season_points_table(_matches(spark, data_dir))


def death_rate_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per 100 cases per continent over the latest country reports."""
    return epidemic.death_rate_by_continent(_cases(spark, data_dir))


def bowler_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs conceded per six legal balls per bowler."""
    return cricket.bowler_economy(_deliveries(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much later reports change a day's figures, per location."""
    return epidemic.report_revisions(_cases(spark, data_dir))


def test_positivity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases as a percentage of new tests per location and week."""
    return epidemic.test_positivity_weekly(_cases(spark, data_dir), read_table(spark, data_dir, "vaccination_reports"))


def runs_by_innings_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets and scoring rate in the opening, middle and final overs, per season."""
    return cricket.runs_by_innings_phase(_matches(spark, data_dir), _deliveries(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and wins for each pair of sides, renamed sides counted as one."""
    return sides.head_to_head(_matches(spark, data_dir), read_table(spark, data_dir, "side_renames"))


def side_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sides by a strength that allows for the strength of their opponents."""
    return sides.side_strengths(_matches(spark, data_dir), read_table(spark, data_dir, "side_renames"))


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batting card of every innings."""
    return scorecards.batting_scorecards(_deliveries(spark, data_dir))


def batting_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting record of every player."""
    return scorecards.batting_averages(_deliveries(spark, data_dir))


def batsman_against_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each batsman fared against each bowler."""
    return scorecards.batsman_against_bowler(_deliveries(spark, data_dir))


def chase_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often chases were won, by overs bowled, wickets lost and runs needed."""
    return scorecards.chase_win_rates(_matches(spark, data_dir), _deliveries(spark, data_dir))


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded results beside those that follow from the balls."""
    return scorecards.match_result_audit(_matches(spark, data_dir), _deliveries(spark, data_dir))


def clean_balls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each ball once, with its match and the score before it, to ``out_dir/typed``; balls without a match go to ``out_dir/quarantine``."""
    clean, unmatched = scorecards.clean_balls(
        _matches(spark, data_dir), _deliveries(spark, data_dir), read_table(spark, data_dir, "side_renames")
    )
    return _write_typed(clean, unmatched, out_dir or run_dir(spark, "clean_balls"))


def _vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vaccination_reports")


def country_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per country and day to ``out_dir/typed``; reports with counts that are no numbers go to ``out_dir/quarantine``.

    The matched reports are stored first, so that both tables come from one pass over the inputs.
    """
    matched = stored(countries.matched_reports(_cases(spark, data_dir), _vaccination_reports(spark, data_dir)), "country_days")
    return _write_typed(countries.country_days(matched), countries.unconvertible_reports(matched), out_dir or run_dir(spark, "country_days"))


def vaccination_coverage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last known share of vaccinated people per country."""
    return countries.vaccination_coverage_latest(_cases(spark, data_dir), _vaccination_reports(spark, data_dir))


def fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per case by how much of the population was vaccinated."""
    matched = countries.matched_reports(_cases(spark, data_dir), _vaccination_reports(spark, data_dir))
    return countries.fatality_by_coverage(countries.country_days(matched))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the World and the continents against the sums of their members."""
    return countries.rollup_reconciliation(_cases(spark, data_dir), read_table(spark, data_dir, "rollup_members"))


def case_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epidemic waves of every country."""
    return countries.case_waves(_cases(spark, data_dir))


def death_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many days deaths trail cases, per country."""
    return countries.death_delays(_cases(spark, data_dir))


def case_report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every published version of the daily figures to ``out_dir/history``; ``countries.known_at`` reads it as of a moment."""
    path = f"{out_dir or run_dir(spark, 'case_report_history')}/history"
    countries.case_report_history(_cases(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's new cases for the next 14 days, and the same method's forecast of the last 14."""
    return countries.case_forecast(_cases(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batsmen and bowlers by runs per 100 balls against average opponents."""
    return ratings.player_ratings(_deliveries(spark, data_dir))
