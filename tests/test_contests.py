"""Sides, scorecards, chases and ratings on rows written by hand. All names and figures are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.groups import linked_groups
from tallyspark.plans import ratings, scorecards, sides
from tests.rows import table


def tuples(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


# ---------------------------------------------------------------- sides


def test_links_join_chains_circles_and_repeats(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(30)]
    random.Random(1).shuffle(chain)
    links = chain + [("x", "y"), ("y", "z"), ("z", "x"), ("x", "y"), ("q", "q"), ("r", None), (None, None)]
    got = dict(tuples(linked_groups(spark.createDataFrame(links, "a string, b string"), "a", "b"), "member", "group"))
    assert got == {f"c{i:02}": "c00" for i in range(31)} | {"x": "x", "y": "x", "z": "x", "q": "q"}
    assert linked_groups(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_a_side_keeps_one_name_through_a_chain_and_a_circle_of_renamings(spark):
    renames = table(spark, "side_renames", [
        {"old_name": "Lancers ", "new_name": "Knights", "first_season": 2008},
        {"old_name": "knights", "new_name": "Royals", "first_season": 2011},
        {"old_name": "Up", "new_name": "Down", "first_season": 2010},
        {"old_name": "Down", "new_name": "Up", "first_season": 2012},
        {"old_name": "Old", "new_name": "Beta", "first_season": 2009},
        {"old_name": "Old", "new_name": "Alpha", "first_season": 2009},
    ])
    assert dict(tuples(sides.side_names(renames), "name", "side")) == {
        "lancers": "royals", "knights": "royals", "royals": "royals", "up": "up", "down": "up", "old": "alpha", "alpha": "alpha", "beta": "alpha",
    }
    played = [
        ("Lancers", "Zebras", "LANCERS "), ("Zebras", "Royals", "Zebras"), ("Knights", "Zebras", None), ("Knights", "Royals", "Royals"),
        ("Zebras", "lancers", "Others"), ("Zebras", "lancers", "Knights"),
    ]
    matches = [{"id": i, "team1": a, "team2": b, "winner": w} for i, (a, b, w) in enumerate(played)]
    got = sides.head_to_head(table(spark, "matches", matches + matches[:2]), renames)
    assert [tuple(r) for r in got.collect()] == [("royals", "zebras", 5, 2, 1, 2)]


def test_strengths_equal_a_direct_solution_for_four_sides(spark):
    # A beats everybody, D nobody; C and D never met.
    wins = {("A", "B"): 7, ("B", "A"): 3, ("A", "C"): 5, ("B", "C"): 4, ("C", "B"): 4, ("A", "D"): 6, ("B", "D"): 2}
    played = [{"team1": a, "team2": b, "winner": a} for (a, b), n in wins.items() for _ in range(n)] + [{"team1": "A", "team2": "D", "winner": None}]
    matches = table(spark, "matches", [{**m, "id": i} for i, m in enumerate(played)])
    got = {r["side"]: r for r in sides.side_strengths(matches, table(spark, "side_renames", [])).collect()}

    names = "abcd"
    won = np.array([[wins.get((i, j), 0) + (i != j) for j in "ABCD"] for i in "ABCD"], float)
    decided = won + won.T
    strength = np.ones(4)
    for _ in range(20000):  # slow, but each step brings every side's expected wins closer to its wins
        strength = won.sum(1) / (decided / (strength[:, None] + strength[None, :])).sum(1)
        strength /= np.prod(strength) ** 0.25
    assert [got[n]["strength"] for n in names] == pytest.approx(strength.tolist(), rel=1e-6)
    assert [(got[n]["decided"], got[n]["won"]) for n in names] == [(21, 18), (20, 9), (13, 4), (8, 0)]
    assert list(got) == list("abcd")


def test_strengths_of_very_unequal_sides_converge():
    won = np.array([100001.0, 1.0])
    decided = np.array([[0, 100002.0], [100002.0, 0]])
    assert sides.strengths(decided, won) == pytest.approx([100001**0.5, 100001**-0.5])


def test_no_matches_give_no_strengths(spark):
    nothing = table(spark, "side_renames", [])
    assert sides.side_strengths(table(spark, "matches", []), nothing).collect() == []
    assert sides.side_strengths(table(spark, "matches", [{"id": 1, "team1": "A", "team2": "a "}]), nothing).collect() == []


# ---------------------------------------------------------------- scorecards


def test_batting_order_and_dismissals(spark):
    balls = [
        {"over": 1, "ball": 1, "batsman": "C", "non_striker": "b", "batsman_runs": 4, "non_boundary": 1, "extras_type": "noballs"},
        {"over": 0, "ball": 1, "batsman": "A ", "non_striker": "B", "batsman_runs": 6},
        {"over": 0, "ball": 2, "batsman": "a", "non_striker": "B", "batsman_runs": 4, "extras_type": "wides"},
        {"over": 0, "ball": 3, "batsman": "B", "non_striker": "A", "is_wicket": 1, "player_dismissed": "a", "dismissal_kind": "run out", "bowler": "X"},
        {"over": 1, "ball": 2, "batsman": None, "non_striker": "B", "player_dismissed": "A", "dismissal_kind": "retired hurt", "bowler": "Y"},
        {"over": 1, "ball": 3, "batsman": "C", "non_striker": "B", "player_dismissed": "Stranger", "dismissal_kind": "bowled"},
        {"inning": 3, "batsman": "C", "non_striker": "D", "batsman_runs": 1},
    ]
    got = scorecards.batting_scorecards(table(spark, "deliveries", balls + balls[:3])).orderBy("inning", "position")
    assert [tuple(r)[1:] for r in got.collect()] == [
        (1, "a", 1, 10, 1, 1, 1, "retired hurt", "Y"),  # both first named on one ball: the batsman comes first
        (1, "b", 2, 0, 1, 0, 0, None, None),
        (1, "c", 3, 4, 2, 0, 0, None, None),
        (3, "c", 1, 1, 1, 0, 0, None, None),
        (3, "d", 2, 0, 0, 0, 0, None, None),
    ]


def test_careers_leave_out_super_overs_and_players_never_out_come_last(spark):
    def innings(match, player, runs, end=None, inning=1):
        last = {"player_dismissed": player, "dismissal_kind": end} if end else {}
        return [{"id": match, "inning": inning, "ball": i, "batsman": player, "non_striker": None, "batsman_runs": 1} for i in range(runs - 1)] + [
            {"id": match, "inning": inning, "ball": 999, "batsman": player, "non_striker": None, "batsman_runs": 1, **last}
        ]

    balls = innings(1, "a", 50, "caught") + innings(2, "A", 100, "retired hurt") + innings(3, "a", 99, "bowled") + innings(3, "a", 30, inning=3) + innings(1, "b", 9)
    got = scorecards.batting_averages(table(spark, "deliveries", balls)).collect()
    assert [tuple(r) for r in got] == [("a", 3, 249, 100, 2, 124.5, 2, 1), ("b", 1, 9, 9, 0, None, 0, 0)]


def test_a_run_out_is_no_success_of_the_bowler(spark):
    got = scorecards.batsman_against_bowler(table(spark, "deliveries", [
        {"ball": 1, "batsman": "A", "bowler": "X ", "player_dismissed": "a", "dismissal_kind": "caught"},
        {"ball": 2, "batsman": "A", "bowler": "x", "player_dismissed": "A", "dismissal_kind": "run out", "batsman_runs": 1},
        {"ball": 3, "batsman": "A", "bowler": "x", "player_dismissed": "other", "dismissal_kind": "bowled", "batsman_runs": 2, "extras_type": "noballs"},
        {"ball": 4, "batsman": "A", "bowler": "Y", "extras_type": "wides"},
        {"ball": 5, "batsman": None, "bowler": "Y"},
    ])).orderBy("bowler")
    assert [tuple(r) for r in got.collect()] == [("a", "x", 3, 3, 1, 100.0), ("a", "y", 0, 0, 0, None)]


# ---------------------------------------------------------------- chases and results


def test_a_chase_has_no_state_after_an_over_without_balls(spark):
    balls = [{"inning": 1, "total_runs": 24}, {"inning": 1, "ball": 2, "total_runs": None}] + [
        {"inning": 2, "over": over, "ball": 1, "total_runs": runs, "is_wicket": out} for over, runs, out in ((0, 4, 1), (2, 12, 0), (3, 9, 1))
    ]
    matches = table(spark, "matches", [{"id": 1, "result": "wickets"}, {"id": 1, "result": "wickets"}])
    got = scorecards.chase_win_rates(matches, table(spark, "deliveries", balls + balls)).orderBy("overs").collect()
    # 25 to win: 21 after one over, 9 after the third; the second has no balls and the fourth ends the chase.
    assert [tuple(r) for r in got] == [(1, 1, 20, 1, 1, 100.0), (3, 1, 0, 1, 1, 100.0)]
    for other in ({"result": "tie"}, {"result": "runs", "method": "D/L"}, {"result": None}):
        assert scorecards.chase_win_rates(table(spark, "matches", [{"id": 1, **other}]), table(spark, "deliveries", balls)).count() == 0


def test_recorded_results_are_checked_against_the_balls(spark):
    def match(i, first, second, **recorded):
        balls = [{"id": i, "inning": n, "ball": 1, "batsman_runs": runs, "batting_team": side, "is_wicket": 1, "dismissal_kind": kind}
                 for n, runs, side, kind in ((1, first, "One", None), (2, second, "Two", None))]
        return {"id": i, **recorded}, balls + [{"id": i, "inning": 2, "ball": 2, "batting_team": "Two", "is_wicket": 1, "dismissal_kind": "retired hurt"}]

    rows = [
        match(1, 5, 3, result="runs", winner="ONE ", result_margin=2.0),
        match(2, 5, 6, result="wickets", winner="Two", result_margin=9.0),
        match(3, 5, 5, result="tie", winner="One"),
        match(4, 5, 3, result="runs", winner="One", result_margin=3.0),
        match(5, 5, 3, result="runs", winner=None, result_margin=2.0),
        match(6, 5, 6, result="runs", winner="One", result_margin=1.0),
        match(7, 5, 6, result="runs", method="D/L"),
    ]
    got = scorecards.match_result_audit(table(spark, "matches", [m for m, _ in rows]), table(spark, "deliveries", [b for _, bs in rows for b in bs]))
    assert dict(tuples(got, "id", "agrees")) == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
    assert tuples(got.where("id = 2"), "scored_result", "scored_winner", "scored_margin") == [("wickets", "Two", 9.0)]


def test_clean_balls_know_the_score_before_them(spark):
    balls = [
        {"over": 0, "ball": 2, "batsman": " Ann", "batsman_runs": 1, "total_runs": None, "extras_type": "legbyes", "extra_runs": 2, "batting_team": "Old"},
        {"over": 0, "ball": 1, "batsman": "ann", "batsman_runs": 4, "is_wicket": 1, "extras_type": "wides"},
        {"over": 1, "ball": 1, "batsman": "Ben"},
        {"inning": 3, "batsman": "Ben"},
        {"id": 9, "batsman": " Kept As Is "},
    ]
    matches = table(spark, "matches", [{"id": 1, "date": "05/04/2012", "venue": "Park"}] * 2)
    renames = table(spark, "side_renames", [{"old_name": "Old", "new_name": "New", "first_season": 2010}])
    clean, unmatched = scorecards.clean_balls(matches, table(spark, "deliveries", balls + balls), renames)
    got = clean.orderBy("inning", "over", "ball")
    assert tuples(got, "batsman", "batting_team", "season", "total_runs", "is_legal", "runs_before", "wickets_before") == [
        ("ann", "t1", 2012, 4, False, 0, 0), ("ann", "new", 2012, 3, True, 4, 1), ("ben", "t1", 2012, 0, True, 7, 1), ("ben", "t1", 2012, 0, True, 0, 0),
    ]
    assert tuples(unmatched, "id", "batsman") == [(9, " Kept As Is ")]


def test_unmatched_balls_keep_missing_values_and_lose_their_copies(spark):
    balls = [{"id": None, "batsman": None}, {"id": None, "ball": None}, {"id": 9, "fielder": "F"}, {"id": 9}]
    deliveries = table(spark, "deliveries", balls * 3)
    for matches in ([{"id": 1}], [{"id": None}], []):
        clean, unmatched = scorecards.clean_balls(table(spark, "matches", matches), deliveries, table(spark, "side_renames", []))
        assert clean.isEmpty()
        assert Counter(unmatched.collect()) == Counter(table(spark, "deliveries", balls).collect())


# ---------------------------------------------------------------- ratings


def test_ratings_equal_a_direct_solution(spark):
    chance = random.Random(7)
    balls = [{"id": i, "batsman": f"B{chance.randrange(6)}", "bowler": f"W{chance.randrange(5)}", "batsman_runs": chance.choice([0, 0, 1, 1, 2, 4, 6])} for i in range(3000)]
    balls += [{"id": 5000, "batsman": "Only", "bowler": "both", "batsman_runs": 6}, {"id": 5001, "batsman": "Both", "bowler": "W1", "batsman_runs": 3}]
    ignored = [{"id": 6000, "batsman": "B1", "extras_type": "wides"}, {"id": 6001, "batsman": None}, {"id": 6002, "batsman": "B1", "inning": 3}]
    got = ratings.player_ratings(table(spark, "deliveries", balls + balls[:9] + ignored)).collect()

    names = sorted({("batsman", b["batsman"].lower()) for b in balls} | {("bowler", b["bowler"].lower()) for b in balls})
    mean = np.mean([b["batsman_runs"] for b in balls])
    seen = np.zeros((len(balls), len(names)))
    for row, b in zip(seen, balls):
        row[names.index(("batsman", b["batsman"].lower()))] = row[names.index(("bowler", b["bowler"].lower()))] = 1
    runs = np.array([b["batsman_runs"] for b in balls]) - mean
    effects = np.linalg.solve(seen.T @ seen + 100 * np.eye(len(names)), seen.T @ runs)
    want = {name: (mean + e) * 100 for name, e in zip(names, effects)}
    assert {(r["role"], r["player"]): r["rating"] for r in got} == pytest.approx(want, rel=1e-5)
    assert [(r["role"], -r["rating"]) for r in got] == sorted((r["role"], -r["rating"]) for r in got)
    assert sum(r["balls"] for r in got if r["role"] == "bowler") == len(balls)
    assert ratings.player_ratings(table(spark, "deliveries", [])).where(F.lit(True)).count() == 0
