"""Generated inputs: operators agree with pandas or a plain-Python statement of the rule, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import differs_keep_null, text_to_bigint
from tallyspark.operators import frequency, modes, running_total, share
from tallyspark.plans import cricket
from tallyspark.sources.tables import DELIVERIES

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "B", "a "])), min_size=0, max_size=40)


@SETTINGS
@given(values=labels)
def test_frequency_matches_value_counts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["v"], r["n"]) for r in frequency(df, "v").collect()]
    counts = pd.Series(values, dtype="object").value_counts(dropna=True)
    want = sorted(((k, int(n)) for k, n in counts.items()), key=lambda kv: (-kv[1], kv[0]))
    assert got == want


@SETTINGS
@given(values=labels, results=st.lists(st.sampled_from([None, "runs", "wickets", "tie"]), min_size=40, max_size=40))
def test_mode_after_a_null_keeping_filter_matches_pandas(spark, values, results):
    rows = list(zip(values, results[: len(values)]))
    df = spark.createDataFrame(rows, "v string, result string")
    got = [r["v"] for r in modes(df.where(differs_keep_null("result", "runs")), "v").collect()]
    pdf = pd.DataFrame(rows, columns=["v", "result"])
    want = sorted(pdf.v[pdf.result != "runs"].mode(dropna=True).tolist()) if rows else []
    assert got == want


@SETTINGS
@given(values=labels)
def test_shares_sum_to_100(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    pcts = [r["pct"] for r in share(df, "v").collect()]
    assert (not pcts and all(v is None for v in values)) or math.isclose(sum(pcts), 100.0)


series = st.lists(
    st.tuples(st.sampled_from(["L", "M", "N"]), st.integers(0, 20), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=series, parts=st.integers(1, 7))
def test_running_total_ends_at_the_group_sum_under_any_partitioning(spark, rows, parts):
    data = [(loc, dt.date(2021, 1, 1) + dt.timedelta(days=d), v) for loc, d, v in rows]
    df = spark.createDataFrame(data, "loc string, d date, v bigint").repartition(parts)
    with_total = df.select("loc", "d", running_total(F.col("v"), "loc", "d").alias("cum")).collect()
    for loc in {r[0] for r in data}:
        last_day = max(d for l_, d, _ in data if l_ == loc)
        present = [v for l_, _, v in data if l_ == loc and v is not None]
        want = sum(present) if present else None
        assert {r["cum"] for r in with_total if r["loc"] == loc and r["d"] == last_day} == {want}


def _plain_bigint(text):
    """The integer rule in plain Python: trim spaces, a decimal number, truncate toward zero, 64 bits."""
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    value = int(decimal.Decimal(t))
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-. ax", max_size=22)), max_size=30))
def test_text_to_bigint_matches_the_plain_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", text_to_bigint("t").alias("n")).collect()}
    assert got == {i: _plain_bigint(t) for i, t in enumerate(texts)}


balls = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(0, 2), st.integers(1, 3),
              st.one_of(st.none(), st.integers(0, 6)), st.sampled_from([None, "wides", "noballs", "byes"])),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(keys=balls, parts=st.integers(1, 6), copies=st.integers(1, 3))
def test_innings_totals_are_independent_of_partitioning_and_repeats(spark, keys, parts, copies):
    # One row per distinct ball key; the first occurrence of a key decides its values.
    first = {}
    for match, inning, over, ball, runs, extra in keys:
        first.setdefault((match, inning, over, ball), (runs, extra))
    rows = []
    for (match, inning, over, ball), (runs, extra) in first.items():
        row = {"id": match, "inning": inning, "over": over, "ball": ball, "total_runs": runs, "extras_type": extra,
               "non_striker": "NS", "bowler": "B", "batsman_runs": 0, "extra_runs": 0, "non_boundary": 0,
               "is_wicket": 1 if runs == 0 else 0, "batting_team": "T1", "bowling_team": "T2"}
        rows.append(tuple(row.get(f.name) for f in DELIVERIES.fields))
    once = spark.createDataFrame(rows, DELIVERIES)
    repeated = spark.createDataFrame(rows * copies, DELIVERIES).repartition(parts)
    assert Counter(map(tuple, cricket.innings_totals(repeated).collect())) == Counter(
        map(tuple, cricket.innings_totals(once).collect()))

    want = Counter()
    for (match, inning, _, _), (runs, extra) in first.items():
        want[(match, inning, "runs")] += runs or 0
        want[(match, inning, "balls")] += 1
        want[(match, inning, "legal")] += extra not in ("wides", "noballs")
    for r in cricket.innings_totals(once).collect():
        assert (r["runs"], r["balls"], r["legal_balls"]) == (
            want[(r["id"], r["inning"], "runs")], want[(r["id"], r["inning"], "balls")],
            want[(r["id"], r["inning"], "legal")])


# ------------------------------------------------------------------ agreement with pandas on generated match frames

teams = st.one_of(st.none(), st.sampled_from(["X", "Y", "X "]))
dates = st.one_of(st.none(), st.sampled_from(["2010-04-01", "2011-05-02", "18/04/2008", "TBC", "2015-02-30", ""]))
match_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), dates, teams, teams,
                                st.one_of(st.none(), st.sampled_from(["Pune", "pune", "Delhi"]))),
                      min_size=0, max_size=30)


def _match_frames(spark, rows):
    from tallyspark.sources.tables import MATCHES

    full = [{"id": i, "date": d, "toss_winner": t, "winner": w, "city": c} for i, d, t, w, c in rows]
    data = [tuple(r.get(f.name) for f in MATCHES.fields) for r in full]
    pdf = pd.DataFrame(full, columns=["id", "date", "toss_winner", "winner", "city"])
    return spark.createDataFrame(data, MATCHES), pdf


def _pandas_season(pdf):
    parsed = pd.to_datetime(pdf.date.str.strip(), format="%Y-%m-%d", errors="coerce")
    return parsed.dt.year


@SETTINGS
@given(rows=match_rows)
def test_toss_flag_counts_match_pandas_equality(spark, rows):
    df, pdf = _match_frames(spark, rows)
    got = {r["toss_winner_won"]: r["n"] for r in cricket.toss_winner_won_counts(df).collect()}
    want = {bool(k): int(v) for k, v in (pdf.toss_winner == pdf.winner).value_counts().items()}
    assert got == want


@SETTINGS
@given(rows=match_rows)
def test_matches_per_season_match_pandas_grouped_count(spark, rows):
    df, pdf = _match_frames(spark, rows)
    got = {r["season"]: r["n_matches"] for r in cricket.matches_per_season(df).collect()}
    pdf = pdf.assign(season=_pandas_season(pdf), id=pdf.id.astype("float"))
    want = {int(k): int(v) for k, v in pdf.groupby("season")["id"].count().items()}
    assert got == want


@SETTINGS
@given(rows=match_rows)
def test_distinct_cities_match_pandas_unique(spark, rows):
    df, pdf = _match_frames(spark, rows)
    got = Counter(r["city"] for r in cricket.distinct_cities(df).collect())
    want = Counter(None if pd.isna(c) else c for c in pdf.city.unique())
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 6)),
                               st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))),
                     min_size=0, max_size=30))
def test_run_sums_and_null_profile_match_pandas(spark, rows):
    balls = [{"id": 1, "ball": i, "batsman": b, "batsman_runs": r} for i, (b, r, _) in enumerate(rows)]
    data = [tuple({"inning": 1, "over": 0, **ball}.get(f.name) for f in DELIVERIES.fields) for ball in balls]
    d = spark.createDataFrame(data, DELIVERIES)
    pdf = pd.DataFrame([(b, r) for b, r, _ in rows], columns=["batsman", "batsman_runs"], dtype="object")
    got = {r["batsman"]: r["runs"] for r in cricket.top_run_scorers(d, k=100).collect()}
    want = {k: int(v) for k, v in pdf.assign(batsman_runs=pdf.batsman_runs.astype("float"))
            .groupby("batsman")["batsman_runs"].sum().items()}
    assert got == want

    from tallyspark.operators import null_counts

    values = spark.createDataFrame([(b, f) for b, _, f in rows], "b string, f double")
    got_nulls = {r["column_name"]: r["n_nulls"] for r in null_counts(values).collect()}
    frame = pd.DataFrame([(b, f) for b, _, f in rows], columns=["b", "f"]).astype({"f": "float"})
    assert got_nulls == {k: int(v) for k, v in frame.isnull().sum().items()}
