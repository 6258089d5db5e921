"""Innings as told by their balls: scorecards, careers, chases, and a check of recorded results.

Inputs: ``deliveries`` (one row per ball) and ``matches`` (one row per match). Repeated rows count once, and the order
of rows makes no difference: balls follow each other by over, then by number in the over. Players and sides are compared
without letter case and surrounding spaces. Innings 3 and 4 are super overs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_of
from tallyspark.functions.numbers import percent, ratio
from tallyspark.functions.predicates import equals_or_false
from tallyspark.functions.text import plain_name
from tallyspark.operators.dedup import distinct_rows
from tallyspark.plans import sqltext as q
from tallyspark.plans.cricket import BALL_KEY, BOWLER_DISMISSALS, ILLEGAL_BALL_EXTRAS, deliveries_dedup
from tallyspark.plans.sides import SIDES_SQL, named_sides, side_names
from tallyspark.sources.stored import stored

#: The way out that costs the side no wicket.
NOT_OUT = "retired hurt"

def _balls(deliveries: DataFrame, *columns: str) -> DataFrame:
    return deliveries_dedup(deliveries.select(*BALL_KEY, *columns))


def _faced() -> Column:
    """Whether a ball counts as faced: all but wides do, also no-balls."""
    return ~F.col("extras_type").eqNullSafe("wides")


def _sum(condition: Column, values: Column | str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(values) if isinstance(values, str) else values)), F.lit(0))


# ---------------------------------------------------------------- batting


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Per innings and player who was in: place in the batting order, runs, balls faced, boundaries, and how it ended.

    The order is that in which players are first named at either end; of two first named on one ball, the batsman
    comes first. ``dismissal_kind`` and ``bowler`` are those of the last ball that names the player as out, NULL if none does.

    A ball gives one row for each player at an end, and these are added up before they are shuffled: all sums are numbers, also
    the place of a player's first ball, so they are kept by hash and nothing is sorted. The few balls that name someone
    as out are looked at apart.
    """
    facing, waiting = range(2)
    balls = _balls(deliveries, "batsman", "non_striker", "player_dismissed", "bowler", "batsman_runs", "extras_type", "non_boundary", "dismissal_kind")
    named = F.array(
        *(F.struct(plain_name(c).alias("player"), F.lit(role).alias("role"))
          for c, role in (("batsman", facing), ("non_striker", waiting)))
    )
    faced = F.col("role") == facing
    # An over has far fewer than 2 ** 20 balls; a missing number comes first.
    over, ball = (F.coalesce(F.col(c) + 1, F.lit(0)) for c in ("over", "ball"))
    boundary = faced & (F.col("non_boundary") == 0)
    cards = (
        balls.select("*", F.inline(named))
        .where("player IS NOT NULL")
        .groupBy("id", "inning", "player")
        .agg(
            F.min(F.shiftleft(over, 21) + 2 * ball + F.col("role")).alias("first_named"),
            _sum(faced, "batsman_runs").alias("runs"),
            F.count_if(faced & _faced()).alias("balls_faced"),
            F.count_if(boundary & (F.col("batsman_runs") == 4)).alias("fours"),
            F.count_if(boundary & (F.col("batsman_runs") == 6)).alias("sixes"),
        )
    )
    ends = (
        balls.where("player_dismissed IS NOT NULL")
        .groupBy(F.col("id").alias("_id"), F.col("inning").alias("_inning"), plain_name("player_dismissed").alias("_player"))
        .agg(F.max_by(F.struct("dismissal_kind", "bowler"), F.struct("over", "ball")).alias("end"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("inning").eqNullSafe(F.col("_inning")) & (F.col("player") == F.col("_player"))
    order = Window.partitionBy("id", "inning").orderBy("first_named")
    return cards.join(ends, same, "left").select(
        "id", "inning", "player", F.row_number().over(order).cast("long").alias("position"), "runs", "balls_faced", "fours", "sixes",
        "end.dismissal_kind", "end.bowler",
    )


BATTING_SCORECARDS_SQL = """
WITH ball AS (SELECT DISTINCT * REPLACE (lower(trim(batsman)) AS batsman, lower(trim(non_striker)) AS non_striker,
                                         lower(trim(player_dismissed)) AS player_dismissed) FROM deliveries),
seen AS (SELECT id, inning, player, min(place) AS place
         FROM (SELECT id, inning, batsman AS player, (over, ball, 0) AS place FROM ball
               UNION ALL SELECT id, inning, non_striker, (over, ball, 1) FROM ball)
         WHERE player IS NOT NULL GROUP BY ALL),
faced AS (SELECT id, inning, batsman AS player, sum(batsman_runs) AS runs,
                 count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS balls_faced,
                 count(*) FILTER (WHERE batsman_runs = 4 AND non_boundary = 0) AS fours,
                 count(*) FILTER (WHERE batsman_runs = 6 AND non_boundary = 0) AS sixes
          FROM ball GROUP BY ALL),
gone AS (SELECT id, inning, player_dismissed AS player, dismissal_kind, bowler FROM ball WHERE player_dismissed IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id, inning, player_dismissed ORDER BY over DESC, ball DESC) = 1)
SELECT id, inning, player, row_number() OVER (PARTITION BY id, inning ORDER BY place) AS position,
       CAST(coalesce(runs, 0) AS BIGINT) AS runs, coalesce(balls_faced, 0) AS balls_faced, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       dismissal_kind, bowler
FROM seen LEFT JOIN faced USING (id, inning, player) LEFT JOIN gone USING (id, inning, player)
"""


def batting_averages(deliveries: DataFrame) -> DataFrame:
    """Per player, over all innings but super overs: innings, runs, highest score, times out, runs per time out, fifties and hundreds.

    Highest average first, players who were never out last, ties by name.
    """
    cards = batting_scorecards(deliveries.where(F.col("inning").isin(1, 2)))
    return (
        cards.groupBy("player")
        .agg(
            F.count(F.lit(1)).alias("innings"),
            F.sum("runs").alias("runs"),
            F.max("runs").alias("highest"),
            F.count_if(F.col("dismissal_kind") != NOT_OUT).alias("outs"),
            F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
            F.count_if(F.col("runs") >= 100).alias("hundreds"),
        )
        .select("player", "innings", "runs", "highest", "outs", ratio("runs", "outs").alias("average"), "fifties", "hundreds")
        .orderBy(F.desc_nulls_last("average"), "player")
    )


BATTING_AVERAGES_SQL = f"""
SELECT player, count(*) AS innings, CAST(sum(runs) AS BIGINT) AS runs, max(runs) AS highest,
       count(*) FILTER (WHERE dismissal_kind <> '{NOT_OUT}') AS outs, {q.ratio("sum(runs)", f"count(*) FILTER (WHERE dismissal_kind <> '{NOT_OUT}')")} AS average,
       count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (WHERE runs >= 100) AS hundreds
FROM ({BATTING_SCORECARDS_SQL}) WHERE inning <= 2 GROUP BY player ORDER BY average DESC NULLS LAST, player
"""


def batsman_against_bowler(deliveries: DataFrame) -> DataFrame:
    """Per batsman and bowler who met: balls faced, runs, dismissals that the bowler is credited with, and runs per 100 balls."""
    balls = _balls(deliveries.where("batsman IS NOT NULL"), "batsman", "bowler", "batsman_runs", "extras_type", "player_dismissed", "dismissal_kind")
    dismissed = (plain_name("player_dismissed") == F.col("its_batsman")) & F.col("dismissal_kind").isin(*BOWLER_DISMISSALS)
    return (
        balls.withColumn("its_batsman", plain_name("batsman"))
        .groupBy(F.col("its_batsman").alias("batsman"), plain_name("bowler").alias("bowler"))
        .agg(
            F.count_if(_faced()).alias("balls"),
            F.coalesce(F.sum("batsman_runs"), F.lit(0)).alias("runs"),
            F.count_if(dismissed).alias("dismissals"),
        )
        .withColumn("strike_rate", percent("runs", "balls"))
    )


BATSMAN_AGAINST_BOWLER_SQL = f"""
SELECT lower(trim(batsman)) AS batsman, lower(trim(bowler)) AS bowler, count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides') AS balls,
       CAST(sum(batsman_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE lower(trim(player_dismissed)) = lower(trim(d.batsman))
                        AND dismissal_kind IN ({", ".join(f"'{k}'" for k in BOWLER_DISMISSALS)})) AS dismissals,
       {q.percent("sum(batsman_runs)", "count(*) FILTER (WHERE extras_type IS DISTINCT FROM 'wides')")} AS strike_rate
FROM (SELECT DISTINCT * FROM deliveries) d WHERE d.batsman IS NOT NULL GROUP BY lower(trim(d.batsman)), lower(trim(d.bowler))
"""


# ---------------------------------------------------------------- results


def chase_win_rates(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How often a chase was won from each state: overs bowled, wickets lost, and runs still needed in steps of ten.

    A state is the end of an over of innings 2 that has balls, as long as runs are needed. Matches that rain cut short, that
    were tied or that lack an innings don't count. Balls are summed by over before they meet the matches.
    """
    overs = _balls(deliveries.where(F.col("inning").isin(1, 2)), "total_runs", "is_wicket").groupBy("id", "inning", "over").agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).alias("runs"), F.sum("is_wicket").alias("fallen")
    )
    match = Window.partitionBy("id")
    so_far = Window.partitionBy("id", "inning").orderBy("over")
    states = (
        overs.withColumn("first_runs", F.sum(F.when(F.col("inning") == 1, F.col("runs"))).over(match))
        .withColumn("wickets", F.sum("fallen").over(so_far))
        .withColumn("needed", F.col("first_runs") + 1 - F.sum("runs").over(so_far))
        .where("inning = 2 AND needed > 0")
    )
    chases = matches.where("result IN ('runs', 'wickets') AND method IS NULL").select("id", (F.col("result") == "wickets").alias("chased")).distinct()
    return (
        states.join(chases, "id")
        .groupBy((F.col("over") + 1).alias("overs"), "wickets", (F.col("needed") - F.col("needed") % 10).alias("needed_from"))
        .agg(F.count(F.lit(1)).alias("chases"), F.count_if("chased").alias("won"))
        .withColumn("win_pct", percent("won", "chases"))
    )


CHASE_WIN_RATES_SQL = f"""
WITH ball AS (SELECT DISTINCT * FROM deliveries),
target AS (SELECT id, coalesce(sum(total_runs), 0) + 1 AS target FROM ball WHERE inning = 1 GROUP BY id),
ends AS (SELECT DISTINCT id, over FROM ball WHERE inning = 2),
state AS (SELECT e.id, e.over + 1 AS overs, sum(b.is_wicket) AS wickets, t.target - coalesce(sum(b.total_runs), 0) AS needed
          FROM ends e JOIN ball b ON b.id = e.id AND b.inning = 2 AND b.over <= e.over JOIN target t ON t.id = e.id GROUP BY e.id, e.over, t.target)
SELECT overs, CAST(wickets AS BIGINT) AS wickets, CAST(needed // 10 * 10 AS BIGINT) AS needed_from, count(*) AS chases,
       count(*) FILTER (WHERE result = 'wickets') AS won, {q.percent("count(*) FILTER (WHERE result = 'wickets')", "count(*)")} AS win_pct
FROM state JOIN (SELECT DISTINCT id, result FROM matches WHERE result IN ('runs', 'wickets') AND method IS NULL) USING (id)
WHERE needed > 0 GROUP BY ALL
"""


def match_result_audit(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each match's recorded result, winner and margin beside those that follow from its balls, and whether they agree.

    Covers matches with a result that rain did not cut short and that have balls in both innings. A missing recorded
    value agrees with nothing.
    """
    balls = _balls(deliveries.where(F.col("inning").isin(1, 2)), "batsman_runs", "extra_runs", "batting_team", "is_wicket", "dismissal_kind")
    first, second = F.col("inning") == 1, F.col("inning") == 2
    scored = F.col("batsman_runs") + F.col("extra_runs")
    lost = second & (F.col("is_wicket") == 1) & ~F.col("dismissal_kind").eqNullSafe(NOT_OUT)
    start = F.struct("over", "ball")
    scores = balls.groupBy("id").agg(
        F.sum(F.when(first, scored)).alias("runs_1"),
        F.sum(F.when(second, scored)).alias("runs_2"),
        F.min_by("batting_team", F.when(first, start)).alias("side_1"),
        F.min_by("batting_team", F.when(second, start)).alias("side_2"),
        F.count_if(lost).alias("lost"),
    )
    ahead, behind = F.col("runs_1") > F.col("runs_2"), F.col("runs_1") < F.col("runs_2")
    recorded = distinct_rows(matches.where("result IS NOT NULL AND method IS NULL").select("id", "result", "winner", "result_margin"))
    audit = recorded.join(scores.where("runs_1 IS NOT NULL AND runs_2 IS NOT NULL"), "id").select(
        "id", "result", "winner", "result_margin", "runs_1", "runs_2",
        F.when(ahead, "runs").when(behind, "wickets").otherwise("tie").alias("scored_result"),
        F.when(ahead, F.col("side_1")).when(behind, F.col("side_2")).alias("scored_winner"),
        F.when(ahead, F.col("runs_1") - F.col("runs_2")).when(behind, 10 - F.col("lost")).cast("double").alias("scored_margin"),
    )
    same_win = equals_or_false(plain_name("winner"), plain_name("scored_winner")) & equals_or_false("result_margin", "scored_margin")
    return audit.withColumn("agrees", (F.col("result") == F.col("scored_result")) & ((F.col("scored_result") == "tie") | same_win))


MATCH_RESULT_AUDIT_SQL = f"""
WITH ball AS (SELECT DISTINCT * FROM deliveries),
score AS (SELECT id, inning, sum(batsman_runs + extra_runs) AS runs, arg_min(batting_team, (over, ball)) AS side,
                 count(*) FILTER (WHERE is_wicket = 1 AND dismissal_kind IS DISTINCT FROM '{NOT_OUT}') AS lost
          FROM ball GROUP BY id, inning),
audit AS (SELECT m.id, m.result, m.winner, m.result_margin, CAST(a.runs AS BIGINT) AS runs_1, CAST(b.runs AS BIGINT) AS runs_2,
                 CASE sign(a.runs - b.runs) WHEN 1 THEN 'runs' WHEN -1 THEN 'wickets' ELSE 'tie' END AS scored_result,
                 CASE sign(a.runs - b.runs) WHEN 1 THEN a.side WHEN -1 THEN b.side END AS scored_winner,
                 CAST(CASE sign(a.runs - b.runs) WHEN 1 THEN a.runs - b.runs WHEN -1 THEN 10 - b.lost END AS DOUBLE) AS scored_margin
          FROM (SELECT DISTINCT id, result, winner, result_margin FROM matches WHERE result IS NOT NULL AND method IS NULL) m
          JOIN score a ON a.id = m.id AND a.inning = 1 JOIN score b ON b.id = m.id AND b.inning = 2)
SELECT *, result = scored_result AND (scored_result = 'tie' OR coalesce(lower(trim(winner)) = lower(trim(scored_winner))
                                      AND result_margin = scored_margin, false)) AS agrees
FROM audit
"""


# ---------------------------------------------------------------- clean balls


def clean_balls(matches: DataFrame, deliveries: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ball once, with its season, venue, unified names and the score before it; and the balls without a match, unchanged.

    The season is the year of the match's date, written either way round. Renamed sides carry their latest name throughout.
    ``total_runs`` is worked out from its parts, which are never missing.

    Looking for copies reads a table three times. Balls without a match are therefore picked out in one pass and stored before
    their copies are looked for, so that the table of all balls is not read three times for them.
    """
    balls = deliveries_dedup(deliveries)
    season = F.coalesce(year_of("date"), year_of("date", "dd/MM/yyyy"))
    played = distinct_rows(matches.select("id", season.alias("season"), "venue"))
    known = balls.join(played, "id")
    earlier = Window.partitionBy("id", "inning").orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, -1)
    players = ["batsman", "non_striker", "bowler", "player_dismissed", "fielder"]
    named = named_sides(known, side_names(renames), ["batting_team", "bowling_team"]).withColumns({c: plain_name(c) for c in players})
    scored = named.withColumn("total_runs", F.col("batsman_runs") + F.col("extra_runs"))
    clean = scored.select(
        *BALL_KEY, "season", "venue", "batting_team", "bowling_team", "batsman", "non_striker", "bowler", "batsman_runs", "extra_runs", "total_runs",
        "extras_type", F.coalesce(~F.col("extras_type").isin(*ILLEGAL_BALL_EXTRAS), F.lit(True)).alias("is_legal"),
        "non_boundary", "is_wicket", "dismissal_kind", "player_dismissed", "fielder",
        F.coalesce(F.sum("total_runs").over(earlier), F.lit(0)).alias("runs_before"),
        F.coalesce(F.sum("is_wicket").over(earlier), F.lit(0)).alias("wickets_before"),
    )
    unmatched = stored(deliveries.join(matches, "id", "left_anti"), "clean_balls")
    return clean, deliveries_dedup(unmatched)


CLEAN_BALLS_SQL = f"""
WITH RECURSIVE {SIDES_SQL},
ball AS (SELECT DISTINCT * REPLACE (batsman_runs + extra_runs AS total_runs) FROM deliveries),
played AS (SELECT DISTINCT id, coalesce({q.iso_year("date")}, {q.dmy_year("date")}) AS season, venue FROM matches)
SELECT id, inning, over, ball, season, venue, coalesce(s.side, lower(trim(batting_team))) AS batting_team,
       coalesce(t.side, lower(trim(bowling_team))) AS bowling_team, lower(trim(batsman)) AS batsman, lower(trim(non_striker)) AS non_striker,
       lower(trim(bowler)) AS bowler, batsman_runs, extra_runs, total_runs, extras_type,
       extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs') AS is_legal, non_boundary, is_wicket, dismissal_kind,
       lower(trim(player_dismissed)) AS player_dismissed, lower(trim(fielder)) AS fielder,
       CAST(coalesce(sum(total_runs) OVER w, 0) AS BIGINT) AS runs_before, CAST(coalesce(sum(is_wicket) OVER w, 0) AS BIGINT) AS wickets_before
FROM ball JOIN played USING (id)
LEFT JOIN side_name s ON s.name = lower(trim(batting_team)) LEFT JOIN side_name t ON t.name = lower(trim(bowling_team))
WINDOW w AS (PARTITION BY id, inning ORDER BY over, ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
