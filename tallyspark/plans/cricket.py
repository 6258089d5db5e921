"""Analyses of a franchise cricket league: one table of matches, one of balls.

Inputs: ``matches`` (one row per match; the day is text) and ``deliveries``
(one row per ball; ``id`` is the match). The season of a match is the year of
its date when the date is valid ``yyyy-MM-dd`` text.

Balls outnumber matches by two orders of magnitude. Analyses that relate the
two therefore aggregate balls per match first and join the small per-match
result, instead of pushing every ball through the join. Repeated match rows
still multiply their balls, exactly as a join of the raw rows would.

Each function takes DataFrames and returns a lazy DataFrame; the ``*_SQL``
constant after it states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import ISO_DATE, parse_date, year_of
from tallyspark.functions.numbers import percent, ratio
from tallyspark.functions.predicates import differs_keep_null, equals_or_false
from tallyspark.operators.dedup import distinct_rows, distinct_wide_rows
from tallyspark.operators.frequency import (
    counts_by,
    frequency,
    keep_largest_per_group,
    modes,
    most_frequent_value,
    share,
    top_k,
)
from tallyspark.operators.profile import column_listing, null_counts, row_count, shape
from tallyspark.plans import sqltext as q

MATCH_COLUMNS = [
    "id", "city", "date", "player_of_match", "venue", "neutral_venue", "team1", "team2", "toss_winner",
    "toss_decision", "winner", "result", "result_margin", "eliminator", "method", "umpire1", "umpire2",
]
DELIVERY_COLUMNS = [
    "id", "inning", "over", "ball", "batsman", "non_striker", "bowler", "batsman_runs", "extra_runs",
    "total_runs", "non_boundary", "is_wicket", "dismissal_kind", "player_dismissed", "fielder",
    "extras_type", "batting_team", "bowling_team",
]

# Extras that do not count as a legal ball of the over.
ILLEGAL_BALL_EXTRAS = ("wides", "noballs")


def busiest_batsman(deliveries: DataFrame) -> Column:
    """Batsman who faced the most balls (ties: smallest name); the default player parameter."""
    return most_frequent_value(deliveries, "batsman")


def with_season(matches: DataFrame, fmt: str = ISO_DATE) -> DataFrame:
    """Every match row plus ``season``, the year of ``date`` under ``fmt`` (NULL if not a valid date)."""
    return matches.withColumn("season", year_of("date", fmt))


def _seasons(matches: DataFrame) -> DataFrame:
    """(id, season) for every match row with a season, repeats kept."""
    return with_season(matches).where(F.col("season").isNotNull()).select("id", "season")


# ---------------------------------------------------------------- profiles


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows sorted ascending on every column in table order, NULLs first."""
    return top_k(df, n, *[F.col(f"`{c}`").asc_nulls_first() for c in df.columns])


def _preview_sql(table: str, columns: list[str]) -> str:
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in columns)
    return f"SELECT * FROM {table} ORDER BY {order} LIMIT 5"


MATCHES_PREVIEW_SQL = _preview_sql("matches", MATCH_COLUMNS)
DELIVERIES_PREVIEW_SQL = _preview_sql("deliveries", DELIVERY_COLUMNS)

matches_null_counts = null_counts
deliveries_null_counts = null_counts
matches_shape = shape
deliveries_shape = shape
matches_columns = column_listing
deliveries_columns = column_listing


def _null_counts_sql(table: str, columns: list[str], floats: tuple[str, ...] = ()) -> str:
    parts = []
    for c in columns:
        present = f'count(CASE WHEN NOT isnan("{c}") THEN 1 END)' if c in floats else f'count("{c}")'
        parts.append(f'count(*) - {present} AS "{c}"')
    return f"UNPIVOT (SELECT {', '.join(parts)} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE n_nulls"


MATCHES_NULL_COUNTS_SQL = _null_counts_sql("matches", MATCH_COLUMNS, ("result_margin",))
DELIVERIES_NULL_COUNTS_SQL = _null_counts_sql("deliveries", DELIVERY_COLUMNS)
MATCHES_SHAPE_SQL = f"SELECT count(*) AS n_rows, CAST({len(MATCH_COLUMNS)} AS BIGINT) AS n_columns FROM matches"
DELIVERIES_SHAPE_SQL = (
    f"SELECT count(*) AS n_rows, CAST({len(DELIVERY_COLUMNS)} AS BIGINT) AS n_columns FROM deliveries"
)


def _columns_sql(table: str) -> str:
    return (
        f"SELECT CAST(ordinal_position - 1 AS BIGINT) AS ordinal, column_name "
        f"FROM information_schema.columns WHERE table_name = '{table}'"
    )


MATCHES_COLUMNS_SQL = _columns_sql("matches")
DELIVERIES_COLUMNS_SQL = _columns_sql("deliveries")


def match_count(matches: DataFrame) -> DataFrame:
    """Number of match rows, repeats counted."""
    return row_count(matches, "n_matches")


MATCH_COUNT_SQL = "SELECT count(*) AS n_matches FROM matches"


def distinct_cities(matches: DataFrame) -> DataFrame:
    """Distinct host cities, exact text; NULL is one value."""
    return matches.select("city").distinct()


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM matches"


def distinct_teams(matches: DataFrame) -> DataFrame:
    """Distinct first-listed team names (sides only ever listed second are absent)."""
    return matches.select(F.col("team1").alias("team")).distinct()


DISTINCT_TEAMS_SQL = "SELECT DISTINCT team1 AS team FROM matches"


def match_date_parse_failures(matches: DataFrame) -> DataFrame:
    """Match rows whose date is not valid ``yyyy-MM-dd``, with the year if it reads as ``dd/MM/yyyy``."""
    return matches.where(parse_date("date").isNull()).select(
        "id", "date", year_of("date", "dd/MM/yyyy").alias("dmy_year")
    )


MATCH_DATE_PARSE_FAILURES_SQL = f"""
SELECT id, date, {q.dmy_year('date')} AS dmy_year FROM matches WHERE {q.iso_year('date')} IS NULL
"""


def matches_dedup(matches: DataFrame) -> DataFrame:
    """Each distinct match row once."""
    return distinct_rows(matches)


MATCHES_DEDUP_SQL = "SELECT DISTINCT * FROM matches"


def deliveries_dedup(deliveries: DataFrame) -> DataFrame:
    """Each distinct ball row once. Copies are looked for in overs in which a ball's number repeats."""
    return distinct_wide_rows(deliveries, series=["id", "inning", "over"], number="ball")


DELIVERIES_DEDUP_SQL = "SELECT DISTINCT * FROM deliveries"


# ---------------------------------------------------------------- seasons


def matches_with_season(matches: DataFrame, fmt: str = ISO_DATE) -> DataFrame:
    """Every match row with its season."""
    return with_season(matches, fmt)


MATCHES_WITH_SEASON_SQL = f"SELECT *, {q.iso_year('date')} AS season FROM matches"


def matches_per_season(matches: DataFrame) -> DataFrame:
    """Match rows with a non-NULL id per season, in season order."""
    return (
        with_season(matches)
        .where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count("id").alias("n_matches"))
        .orderBy("season")
    )


MATCHES_PER_SEASON_SQL = f"""
SELECT season, count(id) AS n_matches FROM {q.seasons()} WHERE season IS NOT NULL
GROUP BY season ORDER BY season
"""


def season_row_counts(matches: DataFrame) -> DataFrame:
    """Match rows per season, whatever their id."""
    return counts_by(with_season(matches), "season")


SEASON_ROW_COUNTS_SQL = f"""
SELECT season, count(*) AS n FROM {q.seasons()} WHERE season IS NOT NULL GROUP BY season ORDER BY season
"""


def season_deliveries(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every ball tagged with its match's season; a match with no balls gives one padded row.

    Balls of unknown matches are dropped. Written as the outer join's two
    halves: balls inner-joined to their match rows, plus one padded row per
    match row whose id no ball carries. In an outer join the preserved (match)
    side can never be the broadcast side, so every ball would be shuffled; in
    the inner join adaptive execution may broadcast the match side whenever
    its measured size is small, and shuffles both sides otherwise. The padded
    half reads only the ball ids, aggregated to distinct values map-side.
    """
    seasons = with_season(matches).select("id", "season")
    ball_columns = [c for c in deliveries.columns if c != "id"]
    tagged = seasons.join(deliveries, "id").select("season", *ball_columns)
    without_balls = seasons.join(deliveries.select("id").distinct(), "id", "left_anti").select(
        "season", *[F.lit(None).cast(deliveries.schema[c].dataType).alias(c) for c in ball_columns]
    )
    return tagged.unionByName(without_balls)


SEASON_DELIVERIES_SQL = f"""
SELECT m.season, {', '.join('d."' + c + '"' for c in DELIVERY_COLUMNS if c != 'id')}
FROM {q.seasons()} m LEFT JOIN deliveries d ON m.id = d.id
"""


def _runs_per_match(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("id").agg(F.sum("total_runs").alias("runs"))


def runs_per_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Total runs per season (0 when a season has no runs at all), in season order."""
    per_match = _runs_per_match(deliveries)
    return (
        _seasons(matches)
        .join(per_match, "id", "left")
        .groupBy("season")
        .agg(F.coalesce(F.sum("runs"), F.lit(0).cast("bigint")).alias("total_runs"))
        .orderBy("season")
    )


_RUNS_BY_SEASON = f"""
SELECT m.season, CAST(coalesce(sum(d.total_runs), 0) AS BIGINT) AS total_runs
FROM {q.seasons()} m LEFT JOIN deliveries d ON m.id = d.id
WHERE m.season IS NOT NULL GROUP BY m.season
"""

RUNS_PER_SEASON_SQL = _RUNS_BY_SEASON + "ORDER BY season\n"


def runs_per_match(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per season: matches, total runs and runs per match; matches without balls count.

    Both measures come from one aggregation of match rows joined to per-match
    run totals, so they are paired by season by construction.
    """
    per_match = _runs_per_match(deliveries)
    totals = (
        _seasons(matches)
        .join(per_match, "id", "left")
        .groupBy("season")
        .agg(
            F.count("id").alias("n_matches"),
            F.coalesce(F.sum("runs"), F.lit(0).cast("bigint")).alias("total_runs"),
        )
    )
    return totals.withColumn("runs_per_match", ratio("total_runs", "n_matches")).orderBy("season")


RUNS_PER_MATCH_SQL = f"""
WITH n AS (SELECT season, count(id) AS n_matches FROM {q.seasons()} WHERE season IS NOT NULL GROUP BY season),
     r AS ({_RUNS_BY_SEASON})
SELECT n.season, n.n_matches, r.total_runs, {q.ratio('r.total_runs', 'n.n_matches')} AS runs_per_match
FROM n JOIN r ON n.season = r.season ORDER BY n.season
"""


def batting_team_runs_per_season(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs and balls of each batting side per season, most runs first within a season."""
    per_match = deliveries.where(F.col("batting_team").isNotNull()).groupBy("id", "batting_team").agg(
        F.sum("total_runs").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    return (
        _seasons(matches)
        .join(per_match, "id")
        .groupBy("season", "batting_team")
        .agg(
            F.coalesce(F.sum("runs"), F.lit(0).cast("bigint")).alias("runs"),
            F.sum("balls").alias("balls"),
        )
        .orderBy("season", F.desc("runs"), "batting_team")
    )


BATTING_TEAM_RUNS_PER_SEASON_SQL = f"""
SELECT m.season, d.batting_team, CAST(coalesce(sum(d.total_runs), 0) AS BIGINT) AS runs, count(*) AS balls
FROM {q.seasons()} m JOIN deliveries d ON m.id = d.id
WHERE m.season IS NOT NULL AND d.batting_team IS NOT NULL
GROUP BY m.season, d.batting_team ORDER BY m.season, runs DESC, d.batting_team
"""


def season_top_scorer(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per season, the batsman or batsmen with the most runs; ties all listed."""
    per_match = deliveries.where(F.col("batsman").isNotNull()).groupBy("id", "batsman").agg(
        F.sum("batsman_runs").alias("runs")
    )
    per_season = (
        _seasons(matches)
        .join(per_match, "id")
        .groupBy("season", "batsman")
        .agg(F.coalesce(F.sum("runs"), F.lit(0).cast("bigint")).alias("runs"))
    )
    return keep_largest_per_group(per_season, ["season"], "runs").orderBy("season", "batsman")


SEASON_TOP_SCORER_SQL = f"""
WITH s AS (SELECT m.season, d.batsman, CAST(coalesce(sum(d.batsman_runs), 0) AS BIGINT) AS runs
           FROM {q.seasons()} m JOIN deliveries d ON m.id = d.id
           WHERE m.season IS NOT NULL AND d.batsman IS NOT NULL GROUP BY m.season, d.batsman)
SELECT season, batsman, runs FROM s
WHERE runs = (SELECT max(runs) FROM s s2 WHERE s2.season = s.season)
ORDER BY season, batsman
"""


def toss_decision_by_season(matches: DataFrame) -> DataFrame:
    """Rows per observed (season, toss decision)."""
    return counts_by(with_season(matches), "season", "toss_decision")


TOSS_DECISION_BY_SEASON_SQL = f"""
SELECT season, toss_decision, count(*) AS n FROM {q.seasons()}
WHERE season IS NOT NULL AND toss_decision IS NOT NULL
GROUP BY season, toss_decision ORDER BY season, toss_decision
"""


def season_award_mode(matches: DataFrame) -> DataFrame:
    """Per season, the player or players named player of the match most often."""
    per_player = (
        with_season(matches)
        .where(F.col("season").isNotNull() & F.col("player_of_match").isNotNull())
        .groupBy("season", F.col("player_of_match").alias("player"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return keep_largest_per_group(per_player, ["season"], "n").orderBy("season", "player")


SEASON_AWARD_MODE_SQL = f"""
WITH s AS (SELECT season, player_of_match AS player, count(*) AS n FROM {q.seasons()}
           WHERE season IS NOT NULL AND player_of_match IS NOT NULL GROUP BY season, player_of_match)
SELECT season, player, n FROM s WHERE n = (SELECT max(n) FROM s s2 WHERE s2.season = s.season)
ORDER BY season, player
"""


def approx_batsmen_per_season(matches: DataFrame, deliveries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct batsmen per season from mergeable HyperLogLog sketches.

    Each match's batsmen are made distinct before the join, so its balls are
    never shuffled by season, and each season has one sketch per task.
    Repeated match rows add the same names twice, which changes nothing.
    ``lg_config_k=14`` gives a relative standard error under 1%.
    """
    per_match = deliveries.where(F.col("batsman").isNotNull()).select("id", "batsman").distinct()
    return (
        _seasons(matches)
        .join(per_match, "id")
        .groupBy("season")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("batsman", lg_config_k)).alias("n_batsmen"))
        .orderBy("season")
    )


# ---------------------------------------------------------------- frequencies and modes


def toss_wins_by_team(matches: DataFrame) -> DataFrame:
    """Tosses won per team, most first."""
    return frequency(matches, "toss_winner", "team")


def _freq_sql(expr: str, name: str, count_name: str = "n", table: str = "matches") -> str:
    return (
        f"SELECT {expr} AS {name}, count(*) AS {count_name} FROM {table} WHERE {expr} IS NOT NULL "
        f"GROUP BY {expr} ORDER BY {count_name} DESC, {name}"
    )


TOSS_WINS_BY_TEAM_SQL = _freq_sql("toss_winner", "team")


def result_counts(matches: DataFrame) -> DataFrame:
    """Matches per kind of result, most frequent first."""
    return frequency(matches, "result")


RESULT_COUNTS_SQL = _freq_sql("result", "result")


def team_win_counts(matches: DataFrame) -> DataFrame:
    """Matches won per team, most first."""
    return frequency(matches, "winner", "team")


TEAM_WIN_COUNTS_SQL = _freq_sql("winner", "team")


def venue_match_counts(matches: DataFrame) -> DataFrame:
    """Matches hosted per venue, most first."""
    return frequency(matches, "venue")


VENUE_MATCH_COUNTS_SQL = _freq_sql("venue", "venue")


def top_award_winners(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players named player of the match most often (ties by name)."""
    return frequency(matches, "player_of_match", "player").limit(k)


TOP_AWARD_WINNERS_SQL = _freq_sql("player_of_match", "player") + " LIMIT 10"


def team_appearances(matches: DataFrame) -> DataFrame:
    """Matches per team counted from both team columns, most first."""
    return frequency(matches.select(F.explode(F.array("team1", "team2")).alias("team")), "team", "team", "n_matches")


TEAM_APPEARANCES_SQL = """
SELECT team, count(*) AS n_matches
FROM (SELECT team1 AS team FROM matches UNION ALL SELECT team2 FROM matches)
WHERE team IS NOT NULL GROUP BY team ORDER BY n_matches DESC, team
"""


def _mode_without(matches: DataFrame, value: str, result: str) -> DataFrame:
    return modes(matches.where(differs_keep_null("result", result)), value)


def _mode_sql(value: str, result: str) -> str:
    return f"""
WITH c AS (SELECT {value}, count(*) AS n FROM matches
           WHERE result IS DISTINCT FROM '{result}' AND {value} IS NOT NULL GROUP BY {value})
SELECT {value} FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY {value}
"""


def venue_mode_not_runs(matches: DataFrame) -> DataFrame:
    """Most frequent venue(s) among matches whose result is not 'runs' (missing results kept)."""
    return _mode_without(matches, "venue", "runs")


def venue_mode_not_wickets(matches: DataFrame) -> DataFrame:
    """Most frequent venue(s) among matches whose result is not 'wickets' (missing results kept)."""
    return _mode_without(matches, "venue", "wickets")


def winner_mode_not_runs(matches: DataFrame) -> DataFrame:
    """Most frequent winner(s) among matches whose result is not 'runs'."""
    return _mode_without(matches, "winner", "runs")


def winner_mode_not_wickets(matches: DataFrame) -> DataFrame:
    """Most frequent winner(s) among matches whose result is not 'wickets'."""
    return _mode_without(matches, "winner", "wickets")


VENUE_MODE_NOT_RUNS_SQL = _mode_sql("venue", "runs")
VENUE_MODE_NOT_WICKETS_SQL = _mode_sql("venue", "wickets")
WINNER_MODE_NOT_RUNS_SQL = _mode_sql("winner", "runs")
WINNER_MODE_NOT_WICKETS_SQL = _mode_sql("winner", "wickets")


def toss_winner_won_counts(matches: DataFrame) -> DataFrame:
    """Matches the toss winner went on to win (true) or not (false, also for no winner)."""
    return (
        matches.groupBy(equals_or_false("toss_winner", "winner").alias("toss_winner_won"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("toss_winner_won")
    )


TOSS_WINNER_WON_COUNTS_SQL = """
SELECT coalesce(toss_winner = winner, false) AS toss_winner_won, count(*) AS n
FROM matches GROUP BY ALL ORDER BY toss_winner_won
"""


def toss_decision_win_rate(matches: DataFrame) -> DataFrame:
    """Per toss decision: decided matches, how many the toss winner won, and that share in percent."""
    decided = matches.where(F.col("toss_decision").isNotNull() & F.col("winner").isNotNull())
    return (
        decided.groupBy("toss_decision")
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(equals_or_false("toss_winner", "winner")).alias("n_toss_winner_won"),
        )
        .withColumn("win_pct", percent("n_toss_winner_won", "n_matches"))
        .orderBy("toss_decision")
    )


TOSS_DECISION_WIN_RATE_SQL = f"""
SELECT toss_decision, n_matches, n_toss_winner_won, {q.percent('n_toss_winner_won', 'n_matches')} AS win_pct
FROM (SELECT toss_decision, count(*) AS n_matches,
             count(*) FILTER (WHERE toss_winner = winner) AS n_toss_winner_won
      FROM matches WHERE toss_decision IS NOT NULL AND winner IS NOT NULL GROUP BY toss_decision)
ORDER BY toss_decision
"""


def team_name_variants(matches: DataFrame) -> DataFrame:
    """Team spellings that differ only in letter case or surrounding spaces.

    Spellings come from team1, team2, toss_winner and winner. Only distinct
    spellings are grouped by their normal form, never raw rows.
    """
    spellings = frequency(
        matches.select(F.explode(F.array("team1", "team2", "toss_winner", "winner")).alias("spelling")),
        "spelling",
    ).withColumn("normal_name", F.lower(F.trim("spelling")))
    crowded = spellings.groupBy("normal_name").agg(F.count(F.lit(1)).alias("_spellings")).where(
        F.col("_spellings") >= 2
    )
    return (
        spellings.join(crowded, "normal_name", "left_semi")
        .select("normal_name", "spelling", "n")
        .orderBy("normal_name", "spelling")
    )


TEAM_NAME_VARIANTS_SQL = """
WITH s AS (SELECT spelling, count(*) AS n, lower(trim(spelling)) AS normal_name
           FROM (SELECT team1 AS spelling FROM matches UNION ALL SELECT team2 FROM matches
                 UNION ALL SELECT toss_winner FROM matches UNION ALL SELECT winner FROM matches)
           WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT normal_name, spelling, n FROM s
WHERE normal_name IN (SELECT normal_name FROM s GROUP BY normal_name HAVING count(*) >= 2)
ORDER BY normal_name, spelling
"""


# ---------------------------------------------------------------- match coverage


def deliveries_orphans(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Match ids that have balls but no match row, with their ball counts.

    Balls are counted per id before the anti-join, so the join sees one row
    per match instead of one per ball.
    """
    per_id = deliveries.groupBy("id").agg(F.count(F.lit(1)).alias("n_balls"))
    return per_id.join(matches.select("id"), "id", "left_anti")


DELIVERIES_ORPHANS_SQL = """
SELECT d.id, count(*) AS n_balls FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.id = d.id) GROUP BY d.id
"""


def matches_without_deliveries(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches that have no ball rows, with result and season."""
    ball_ids = deliveries.select("id").distinct()
    return (
        with_season(matches)
        .join(ball_ids, "id", "left_anti")
        .select("id", "result", "season")
        .distinct()
    )


MATCHES_WITHOUT_DELIVERIES_SQL = f"""
SELECT DISTINCT id, result, season FROM {q.seasons()} m
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.id = m.id)
"""


# ---------------------------------------------------------------- balls


def player_deliveries(deliveries: DataFrame, player: str | None = None) -> DataFrame:
    """All balls faced by ``player`` (exact name); by default the batsman who faced the most."""
    if player is None:
        player = busiest_batsman(deliveries)
    return deliveries.where(F.col("batsman") == F.lit(player))


PLAYER_DELIVERIES_SQL = f"SELECT * FROM deliveries WHERE batsman = {q.BUSIEST_BATSMAN}"


def player_dismissal_share(deliveries: DataFrame, player: str | None = None) -> DataFrame:
    """Count and percentage of each dismissal kind on balls ``player`` faced (whoever was out)."""
    if player is None:
        player = busiest_batsman(deliveries)
    return share(deliveries.where(F.col("batsman") == F.lit(player)), "dismissal_kind")


def _share_sql(where: str) -> str:
    return f"""
SELECT dismissal_kind, n, n / sum(n) OVER () * 100 AS pct
FROM (SELECT dismissal_kind, count(*) AS n FROM deliveries
      WHERE {where} AND dismissal_kind IS NOT NULL GROUP BY dismissal_kind)
ORDER BY n DESC, dismissal_kind
"""


PLAYER_DISMISSAL_SHARE_SQL = _share_sql(f"batsman = {q.BUSIEST_BATSMAN}")


def player_dismissals(deliveries: DataFrame, player: str | None = None) -> DataFrame:
    """How ``player`` was actually out: dismissal kinds on balls where that player was dismissed."""
    if player is None:
        player = busiest_batsman(deliveries)
    return share(deliveries.where(F.col("player_dismissed") == F.lit(player)), "dismissal_kind")


PLAYER_DISMISSALS_SQL = _share_sql(f"player_dismissed = {q.BUSIEST_BATSMAN}")


def top_run_scorers(deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` batsmen with the most runs, ties by name.

    Runs are summed map-side before the shuffle, so a batsman who faces a
    large share of all balls costs no more than any other.
    """
    per_batsman = deliveries.where(F.col("batsman").isNotNull()).groupBy("batsman").agg(
        F.coalesce(F.sum("batsman_runs"), F.lit(0).cast("bigint")).alias("runs")
    )
    return top_k(per_batsman, k, F.desc("runs"), F.asc("batsman"))


TOP_RUN_SCORERS_SQL = """
SELECT batsman, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs FROM deliveries
WHERE batsman IS NOT NULL GROUP BY batsman ORDER BY runs DESC, batsman LIMIT 10
"""


def extras_by_type(deliveries: DataFrame) -> DataFrame:
    """Balls and runs given away per kind of extra, most runs first."""
    return (
        deliveries.where(F.col("extras_type").isNotNull())
        .groupBy("extras_type")
        .agg(F.count(F.lit(1)).alias("n_balls"), F.sum("extra_runs").alias("extra_runs"))
        .orderBy(F.desc("extra_runs"), "extras_type")
    )


EXTRAS_BY_TYPE_SQL = """
SELECT extras_type, count(*) AS n_balls, CAST(sum(extra_runs) AS BIGINT) AS extra_runs FROM deliveries
WHERE extras_type IS NOT NULL GROUP BY extras_type ORDER BY extra_runs DESC, extras_type
"""


# A ball is identified by (id, inning, over, ball); rows sharing it are copies.
BALL_KEY = ["id", "inning", "over", "ball"]
# What the innings measures read from a ball, with its key.
INNINGS_INPUTS = [*BALL_KEY, "total_runs", "is_wicket", "extras_type"]


def innings_measures(n: str | None = None):
    """Per-innings aggregates over distinct balls: runs, wickets, balls, legal balls.

    Each row is one ball, or as many like it as column ``n`` says.
    """
    legal = F.coalesce(~F.col("extras_type").isin(*ILLEGAL_BALL_EXTRAS), F.lit(True))
    if n is None:
        sums = F.sum("total_runs"), F.sum("is_wicket"), F.count(F.lit(1)), F.count_if(legal)
    else:
        sums = F.sum(F.col("total_runs") * F.col(n)), F.sum(F.col("is_wicket") * F.col(n)), F.sum(n), F.sum(F.when(legal, F.col(n)).otherwise(0))
    runs, wickets, balls, legal_balls = sums
    return [
        F.coalesce(runs, F.lit(0).cast("bigint")).alias("runs"),
        wickets.alias("wickets"),
        balls.alias("balls"),
        legal_balls.alias("legal_balls"),
    ]


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets, balls and legal balls of every innings, each distinct ball once.

    Repeated balls are identical rows, and rows sharing a ball key are copies,
    so de-duplicating the key with the three measured columns removes exactly
    the repeats while shuffling seven narrow columns instead of whole rows.
    Balls of an innings that differ in their over alone, such as all first
    balls without a run, are shuffled as one row with their number.
    Copies collapse map-side before the de-duplication shuffle, and the
    per-innings sums are combined map-side before theirs, so neither a ball
    repeated many times nor a very long innings lands whole in one task.
    """
    balls = distinct_rows(deliveries.select(*INNINGS_INPUTS), counted="over")
    return balls.groupBy("id", "inning").agg(*innings_measures("n_rows"))


_ILLEGAL = ", ".join(f"'{e}'" for e in ILLEGAL_BALL_EXTRAS)

INNINGS_TOTALS_SQL = f"""
SELECT id, inning, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, CAST(sum(is_wicket) AS BIGINT) AS wickets,
       count(*) AS balls,
       count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ({_ILLEGAL})) AS legal_balls
FROM (SELECT DISTINCT * FROM deliveries) GROUP BY id, inning
"""


def approx_innings_runs_median(matches: DataFrame, deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median innings total per season (innings 1 and 2), with the exact innings count.

    ``percentile_approx`` keeps a mergeable quantile summary per season, so
    no season's innings are ever gathered in one place; ``accuracy=10000``
    bounds the rank error at 0.01% of the innings.
    """
    innings = innings_totals(deliveries).where(F.col("inning").isin(1, 2))
    seasons = _seasons(matches).distinct()
    return (
        innings.join(seasons, "id")
        .groupBy("season")
        .agg(
            F.percentile_approx("runs", 0.5, accuracy).alias("median_runs"),
            F.count(F.lit(1)).alias("n_innings"),
        )
        .orderBy("season")
    )


# ---------------------------------------------------------------- bowling, batting and team tables

# Dismissals credited to the bowler; run outs, retirements and obstruction are not.
BOWLER_DISMISSALS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")


def _distinct_balls(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Each ball once, with ``columns``. Rows sharing a ball key are copies, so the key and the
    wanted columns are enough to remove repeats; the map-side partial aggregation drops local
    copies before the shuffle."""
    return deliveries.select(*BALL_KEY, *columns).distinct()


def bowler_wickets(deliveries: DataFrame) -> DataFrame:
    """Wickets credited to each bowler and balls bowled, each ball once; most wickets first.

    A wicket counts when its dismissal kind is credited to the bowler (see
    ``BOWLER_DISMISSALS``). Balls include wides and no-balls.
    """
    balls = _distinct_balls(deliveries, "bowler", "dismissal_kind")
    return (
        balls.where(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(
            F.count_if(F.col("dismissal_kind").isin(*BOWLER_DISMISSALS)).alias("wickets"),
            F.count(F.lit(1)).alias("n_balls"),
        )
        .orderBy(F.desc("wickets"), "bowler")
    )


_CREDITED = ", ".join(f"'{k}'" for k in BOWLER_DISMISSALS)

BOWLER_WICKETS_SQL = f"""
SELECT bowler, count(*) FILTER (WHERE dismissal_kind IN ({_CREDITED})) AS wickets, count(*) AS n_balls
FROM (SELECT DISTINCT id, inning, over, ball, bowler, dismissal_kind FROM deliveries)
WHERE bowler IS NOT NULL GROUP BY bowler ORDER BY wickets DESC, bowler
"""


def batsman_strike_rate(deliveries: DataFrame, min_balls: int = 0) -> DataFrame:
    """Runs per 100 balls faced for every batsman with at least ``min_balls`` balls faced.

    Each ball once; a wide is not a ball faced, a no-ball is. Highest strike
    rate first, ties by batsman.
    """
    balls = _distinct_balls(deliveries, "batsman", "batsman_runs", "extras_type")
    faced = F.coalesce(F.col("extras_type") != F.lit("wides"), F.lit(True))
    per_batsman = (
        balls.where(F.col("batsman").isNotNull())
        .groupBy("batsman")
        .agg(
            F.coalesce(F.sum("batsman_runs"), F.lit(0).cast("bigint")).alias("runs"),
            F.count_if(faced).alias("balls_faced"),
        )
        .where(F.col("balls_faced") >= F.lit(min_balls))
    )
    return per_batsman.withColumn("strike_rate", percent("runs", "balls_faced")).orderBy(
        F.desc_nulls_last("strike_rate"), "batsman"
    )


BATSMAN_STRIKE_RATE_SQL = f"""
SELECT batsman, runs, balls_faced, {q.percent('runs', 'balls_faced')} AS strike_rate
FROM (SELECT batsman, CAST(coalesce(sum(batsman_runs), 0) AS BIGINT) AS runs,
             count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS balls_faced
      FROM (SELECT DISTINCT id, inning, over, ball, batsman, batsman_runs, extras_type FROM deliveries)
      WHERE batsman IS NOT NULL GROUP BY batsman)
ORDER BY strike_rate DESC NULLS LAST, batsman
"""


def _side(name: Column | str) -> Column:
    """A side's name without differences in letter case and surrounding spaces."""
    return F.lower(F.trim(name))


def venue_toss_advantage(matches: DataFrame) -> DataFrame:
    """Per venue: decided matches, how many the toss winner won, and that share in percent.

    Each match counts once. Names are compared without letter case and surrounding spaces.
    """
    decided = matches.where(F.col("venue").isNotNull() & F.col("winner").isNotNull()).dropDuplicates(["id"])
    return (
        decided.groupBy("venue")
        .agg(
            F.count(F.lit(1)).alias("n_matches"),
            F.count_if(equals_or_false(_side("toss_winner"), _side("winner"))).alias("n_toss_winner_won"),
        )
        .withColumn("win_pct", percent("n_toss_winner_won", "n_matches"))
        .orderBy("venue")
    )


VENUE_TOSS_ADVANTAGE_SQL = f"""
SELECT venue, n_matches, n_toss_winner_won, {q.percent('n_toss_winner_won', 'n_matches')} AS win_pct
FROM (SELECT venue, count(*) AS n_matches, count(*) FILTER (WHERE lower(trim(toss_winner)) = lower(trim(winner))) AS n_toss_winner_won
      FROM (SELECT DISTINCT id, venue, toss_winner, winner FROM matches) WHERE venue IS NOT NULL AND winner IS NOT NULL GROUP BY venue)
ORDER BY venue
"""


def season_points_table(matches: DataFrame) -> DataFrame:
    """Per season and side (either team column): matches played, won, lost and without result.

    Each match counts once. Names are compared without letter case and
    surrounding spaces, and a side is shown under the first of its spellings.
    A match with no winner counts as no result for both sides. Ordered by
    season, then wins descending, then side.
    """
    once = with_season(matches).where(F.col("season").isNotNull()).dropDuplicates(["id"])
    sides = once.select("season", "winner", F.explode(F.array("team1", "team2")).alias("team"))
    won = equals_or_false(_side("team"), _side("winner"))
    no_result = F.col("winner").isNull()
    return (
        sides.where(F.col("team").isNotNull())
        .groupBy("season", _side("team").alias("_side"))
        .agg(
            F.min("team").alias("team"),
            F.count(F.lit(1)).alias("played"),
            F.count_if(won).alias("won"),
            F.count_if(~won & ~no_result).alias("lost"),
            F.count_if(no_result).alias("no_result"),
        )
        .drop("_side")
        .orderBy("season", F.desc("won"), "team")
    )


SEASON_POINTS_TABLE_SQL = f"""
SELECT season, min(team) AS team, count(*) AS played,
       count(*) FILTER (WHERE lower(trim(team)) = lower(trim(winner))) AS won,
       count(*) FILTER (WHERE winner IS NOT NULL AND lower(trim(team)) <> lower(trim(winner))) AS lost,
       count(*) FILTER (WHERE winner IS NULL) AS no_result
FROM (SELECT season, winner, unnest([team1, team2]) AS team
      FROM (SELECT DISTINCT id, season, winner, team1, team2 FROM {q.seasons()}))
WHERE season IS NOT NULL AND team IS NOT NULL
GROUP BY season, lower(trim(team)) ORDER BY season, won DESC, team
"""


# Extras charged to the bowler's runs conceded; byes, leg byes and penalty runs are not.
BOWLER_CHARGED_EXTRAS = ("wides", "noballs")


def bowler_economy(deliveries: DataFrame, min_balls: int = 0) -> DataFrame:
    """Runs conceded per six legal balls for every bowler with at least ``min_balls`` legal balls.

    Each ball once. Runs conceded are the batsman's runs plus wide and
    no-ball extras; legal balls exclude wides and no-balls. Lowest economy
    first (NULL, for no legal balls, last), ties by bowler.
    """
    balls = _distinct_balls(deliveries, "bowler", "batsman_runs", "extra_runs", "extras_type")
    charged = F.when(F.col("extras_type").isin(*BOWLER_CHARGED_EXTRAS), F.col("extra_runs")).otherwise(F.lit(0))
    legal = F.coalesce(~F.col("extras_type").isin(*ILLEGAL_BALL_EXTRAS), F.lit(True))
    per_bowler = (
        balls.where(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(
            F.coalesce(F.sum(F.coalesce(F.col("batsman_runs"), F.lit(0)) + F.coalesce(charged, F.lit(0))),
                       F.lit(0).cast("bigint")).alias("runs_conceded"),
            F.count_if(legal).alias("legal_balls"),
        )
        .where(F.col("legal_balls") >= F.lit(min_balls))
    )
    return per_bowler.withColumn("economy", ratio("runs_conceded", "legal_balls") * F.lit(6.0)).orderBy(
        F.asc_nulls_last("economy"), "bowler"
    )


_CHARGED = ", ".join(f"'{e}'" for e in BOWLER_CHARGED_EXTRAS)

BOWLER_ECONOMY_SQL = f"""
SELECT bowler, runs_conceded, legal_balls, {q.ratio('runs_conceded', 'legal_balls')} * 6.0 AS economy
FROM (SELECT bowler,
             CAST(coalesce(sum(coalesce(batsman_runs, 0)
                  + CASE WHEN extras_type IN ({_CHARGED}) THEN coalesce(extra_runs, 0) ELSE 0 END), 0) AS BIGINT)
                 AS runs_conceded,
             count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ({_ILLEGAL})) AS legal_balls
      FROM (SELECT DISTINCT id, inning, over, ball, bowler, batsman_runs, extra_runs, extras_type FROM deliveries)
      WHERE bowler IS NOT NULL GROUP BY bowler)
ORDER BY economy ASC NULLS LAST, bowler
"""


# First over of each part of an innings; overs count from 0.
PHASES = {"opening": 0, "middle": 6, "final": 15}


def runs_by_innings_phase(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs, wickets, legal balls and runs per six legal balls in each phase of the innings, per season.

    Innings 1 and 2 only, each ball once. Balls are summed per match and phase before they meet the matches.
    """
    number = sum(F.when(F.col("over") >= first, 1).otherwise(0) for first in PHASES.values())
    balls = _distinct_balls(deliveries.where(F.col("inning").isin(1, 2)), "total_runs", "is_wicket", "extras_type")
    legal = F.col("extras_type").isNull() | ~F.col("extras_type").isin(*ILLEGAL_BALL_EXTRAS)
    per_match = balls.groupBy("id", number.alias("number")).agg(
        F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"), F.count_if(legal).alias("legal_balls")
    )
    return (
        per_match.join(_seasons(matches).distinct(), "id")
        .groupBy("season", "number")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("runs", "wickets", "legal_balls")))
        .orderBy("season", "number")
        .select(
            "season", F.element_at(F.array(*map(F.lit, PHASES)), F.col("number")).alias("phase"),
            "runs", "wickets", "legal_balls", (ratio("runs", "legal_balls") * 6).alias("runs_per_over"),
        )
    )


RUNS_BY_INNINGS_PHASE_SQL = f"""
SELECT season, phase, runs, wickets, legal_balls, {q.ratio("runs", "legal_balls")} * 6 AS runs_per_over
FROM (SELECT season, CASE WHEN over < 6 THEN 'opening' WHEN over < 15 THEN 'middle' ELSE 'final' END AS phase,
             min(over) AS first_over, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs,
             CAST(coalesce(sum(is_wicket), 0) AS BIGINT) AS wickets,
             count(*) FILTER (WHERE extras_type IS NULL OR extras_type NOT IN ({_ILLEGAL})) AS legal_balls
      FROM (SELECT DISTINCT * FROM deliveries WHERE inning IN (1, 2))
      JOIN (SELECT DISTINCT id, season FROM {q.seasons()} WHERE season IS NOT NULL) USING (id)
      GROUP BY season, phase)
ORDER BY season, first_over
"""
