"""Batsmen and bowlers rated by runs per 100 balls, allowing for whom they faced.

A ball's runs are taken as the mean of all balls plus an effect of the batsman and one of the bowler. Effects are drawn
towards 0, as if everybody had ``PRIOR_BALLS`` more balls of average outcome, so a few lucky balls make nobody the best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import plain_name
from tallyspark.plans.cricket import BALL_KEY, deliveries_dedup
from tallyspark.sources.stored import stored

PRIOR_BALLS = 100
#: Largest change of an effect, in runs per ball, at which the effects count as found.
ACCURACY = 1e-6


def player_ratings(deliveries: DataFrame) -> DataFrame:
    """Per role and player: balls, runs per 100 balls, and the same as it would be against average opponents.

    Innings 1 and 2 without wides; names are compared without letter case and surrounding spaces. A high rating is good for
    batsmen and bad for bowlers. Ordered by role, then rating, highest first, then player.

    Balls are added up for each pair of players once. Each round then gives all bowlers the effects that fit the batsmen's best, and
    all batsmen those that fit the new bowlers' best; as both are exact, the sum of squares falls until it is least. Raising all
    batsmen and lowering all bowlers alike changes no expected run, so rounds alone settle this balance slowly. It is set
    directly to where the squares of the effects are least. Rounds are stored; the driver sees only sums, so pairs and effects meet
    in merge joins: a broadcast in each round would send all players through it again and again.
    """
    balls = deliveries_dedup(deliveries.where("inning IN (1, 2) AND batsman IS NOT NULL").select(*BALL_KEY, "batsman", "bowler", "batsman_runs", "extras_type"))
    pairs = stored(
        balls.where(~F.col("extras_type").eqNullSafe("wides"))
        .groupBy(plain_name("batsman").alias("batsman"), plain_name("bowler").alias("bowler"))
        .agg(F.count(F.lit(1)).alias("balls"), F.sum("batsman_runs").cast("double").alias("runs")),
        "player_ratings",
    )
    total = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    def best(player: str, other: str, effects: DataFrame) -> DataFrame:
        left_over = F.col("runs") - F.col("balls") * (F.col("effect") + total)
        return pairs.join(effects.hint("merge"), other).groupBy(player).agg((F.sum(left_over) / (F.sum("balls") + PRIOR_BALLS)).alias("effect"))

    effects = {"batsman": pairs.select("batsman", F.lit(0.0).alias("effect")).distinct()}
    change = 1.0
    while change > ACCURACY:
        bowlers = best("bowler", "batsman", effects["batsman"])
        before = effects["batsman"].withColumnRenamed("effect", "before")
        batsmen = best("batsman", "bowler", bowlers).join(before.hint("merge"), "batsman")
        both = stored(
            batsmen.select(F.lit("batsman").alias("role"), F.col("batsman").alias("player"), "effect", "before").union(
                bowlers.select(F.lit("bowler"), "bowler", "effect", F.lit(None))
            ),
            "player_ratings",
        )
        raised = F.when(F.col("role") == "batsman", 1.0).otherwise(-1.0)
        shift = both.agg(-F.avg(raised * F.col("effect"))).first()[0] or 0.0
        moved = both.withColumn("effect", F.col("effect") + raised * shift)
        effects = {role: moved.where(F.col("role") == role).select(F.col("player").alias(role), "effect") for role in ("batsman", "bowler")}
        change = moved.agg(F.max(F.abs(F.col("effect") - F.col("before")))).first()[0] or 0.0

    def rated(role: str) -> DataFrame:
        raw = pairs.groupBy(role).agg(F.sum("balls").alias("balls"), (F.sum("runs") / F.sum("balls") * 100).alias("raw_rate"))
        return raw.join(effects[role].hint("merge"), role).select(
            F.lit(role).alias("role"), F.col(role).alias("player"), "balls", "raw_rate", ((F.col("effect") + total) * 100).alias("rating")
        )

    return rated("batsman").union(rated("bowler")).orderBy("role", F.desc("rating"), "player")
