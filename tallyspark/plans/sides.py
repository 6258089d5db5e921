"""How the sides of a league compare: matches and wins for each pair of sides, and a strength for each side.

Inputs: ``matches`` (one row per match) and ``side_renames`` (one row per renaming of a side). A side that was
renamed is one side in all seasons. Names are compared without letter case and surrounding spaces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import plain_name
from tallyspark.operators.groups import linked_groups
from tallyspark.sources.stored import stored

#: Matches that every two sides get on top of their own, one won by each, when strengths are worked out. Without
#: them, a side that never lost would be infinitely strong.
EXTRA_MATCHES = 2


def side_names(renames: DataFrame) -> DataFrame:
    """``name`` and ``side`` for every name in ``renames``: what to call the side that had this name.

    Names linked by renamings, directly or through others, are one side. It is called by the new name of its
    latest renaming (ties: the first name in alphabetical order), also if names go round in a circle.
    """
    changes = renames.select(plain_name("old_name").alias("old_name"), plain_name("new_name").alias("new_name"), "first_season")
    groups = linked_groups(changes, "old_name", "new_name")
    latest = (
        changes.join(groups, F.col("old_name") == F.col("member"))
        .groupBy("group")
        .agg(F.min(F.struct(-F.col("first_season"), "new_name")).getField("new_name").alias("side"))
    )
    return stored(groups.join(latest, "group").select(F.col("member").alias("name"), "side"), "side_names")


def named_sides(df: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the sides in ``columns`` called as ``names`` says, all others by their own name in compared form."""
    for c in columns:
        its = names.select(F.col("name").alias("_name"), F.col("side").alias("_side"))
        df = df.join(its, plain_name(c) == F.col("_name"), "left").withColumn(c, F.coalesce("_side", plain_name(c))).drop("_name", "_side")
    return df


def head_to_head(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Per two sides that met: their matches, those won by each, and those won by neither.

    ``side_a`` comes first in alphabetical order, whichever column names it. Matches of a side against itself, under an
    old and a new name, are left out. Each match counts once. Matches are counted by the names as written
    before these are looked up, so the look-up sees a few rows for each pair.
    """
    sides = ["team1", "team2", "winner"]
    once = matches.select("id", *(plain_name(c).alias(c) for c in sides)).distinct()
    counted = named_sides(once.groupBy(*sides).agg(F.count(F.lit(1)).alias("n")), side_names(renames), sides)

    def won_by(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("winner") == F.col(side), F.col("n"))), F.lit(0))

    return (
        counted.where("team1 <> team2")
        .select(F.least("team1", "team2").alias("side_a"), F.greatest("team1", "team2").alias("side_b"), "winner", "n")
        .groupBy("side_a", "side_b")
        .agg(F.sum("n").alias("matches"), won_by("side_a").alias("won_a"), won_by("side_b").alias("won_b"))
        .withColumn("undecided", F.col("matches") - F.col("won_a") - F.col("won_b"))
    )


# Names linked to each name, through any number of renamings; UNION drops repeats, so circles end.
SIDES_SQL = """
change AS (SELECT DISTINCT lower(trim(old_name)) AS old_name, lower(trim(new_name)) AS new_name, first_season FROM side_renames),
linked AS (SELECT old_name AS name, new_name AS other FROM change UNION SELECT new_name, old_name FROM change
           UNION SELECT l.name, e.other FROM linked l
           JOIN (SELECT old_name AS name, new_name AS other FROM change UNION ALL SELECT new_name, old_name FROM change) e ON e.name = l.other),
side_name AS (SELECT l.name, arg_min(c.new_name, (-c.first_season, c.new_name)) AS side
              FROM linked l JOIN change c ON c.old_name = l.other GROUP BY l.name)
"""

HEAD_TO_HEAD_SQL = f"""
WITH RECURSIVE {SIDES_SQL},
played AS (SELECT m.id, coalesce(a.side, m.team1) AS team1, coalesce(b.side, m.team2) AS team2, coalesce(w.side, m.winner) AS winner
           FROM (SELECT DISTINCT id, lower(trim(team1)) AS team1, lower(trim(team2)) AS team2, lower(trim(winner)) AS winner FROM matches) m
           LEFT JOIN side_name a ON a.name = m.team1 LEFT JOIN side_name b ON b.name = m.team2 LEFT JOIN side_name w ON w.name = m.winner)
SELECT least(team1, team2) AS side_a, greatest(team1, team2) AS side_b, count(*) AS matches,
       count(*) FILTER (WHERE winner = least(team1, team2)) AS won_a, count(*) FILTER (WHERE winner = greatest(team1, team2)) AS won_b,
       count(*) FILTER (WHERE winner IS NULL OR winner NOT IN (team1, team2)) AS undecided
FROM played WHERE team1 <> team2 GROUP BY side_a, side_b
"""


def strengths(decided: np.ndarray, won: np.ndarray, accuracy: float = 1e-9) -> np.ndarray:
    """The strengths under which each side's expected wins equal its wins; their product is 1.

    ``decided[i, j]`` are the matches between two sides that either won, ``won[i]`` all wins of a side. A side of strength ``s``
    beats one of strength ``t`` with probability ``s / (s + t)``. Newton's method on the logarithms, with steps halved while they
    make the likelihood worse, runs until a step changes no strength by more than the share ``accuracy``.
    """
    n = len(won)
    log_strength = np.zeros(n)

    def likelihood(x: np.ndarray) -> float:
        return float(won @ x - (decided * np.logaddexp(x[:, None], x[None, :])).sum() / 2)

    while n:
        chance = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        missing = won - (decided * chance).sum(axis=1)
        weight = decided * chance * (1 - chance)
        # All strengths times the same factor are as good; the ones fix the mean of the logarithms at 0.
        step = np.linalg.solve(np.diag(weight.sum(axis=1)) - weight + 1, missing)
        while np.abs(step).max() > accuracy and likelihood(log_strength + step) < likelihood(log_strength):
            step /= 2
        log_strength += step
        if np.abs(step).max() <= accuracy:
            break
    return np.exp(log_strength - log_strength.mean()) if n else log_strength


def side_strengths(matches: DataFrame, renames: DataFrame) -> DataFrame:
    """Per side: its decided matches, those it won, and its strength against the strength of its opponents.

    Every two sides get ``EXTRA_MATCHES`` more matches for the strengths alone. Strongest first, ties by name.

    Matches are counted by pair in Spark. The driver then solves one equation for each side, with a matrix that has a
    row and a column for each side; its size depends on the number of sides only, not on the number of matches.
    """
    spark = matches.sparkSession
    pairs = head_to_head(matches, renames).select("side_a", "side_b", "won_a", "won_b").collect()
    names = sorted({name for p in pairs for name in (p["side_a"], p["side_b"])})
    number = {name: i for i, name in enumerate(names)}
    wins = np.zeros((len(names), len(names)))
    for p in pairs:
        a, b = number[p["side_a"]], number[p["side_b"]]
        wins[a, b], wins[b, a] = p["won_a"], p["won_b"]
    more = wins + EXTRA_MATCHES / 2 * (1 - np.eye(len(names)))
    found = strengths(more + more.T, more.sum(axis=1))
    rows = [
        (name, int(wins[i].sum() + wins[:, i].sum()), int(wins[i].sum()), float(found[i])) for name, i in number.items()
    ]
    return spark.createDataFrame(rows, "side string, decided long, won long, strength double").orderBy(F.desc("strength"), "side")
