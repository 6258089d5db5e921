"""Small tables for tests, from rows that name only the columns they are about."""

from __future__ import annotations

import datetime as dt

from tallyspark.sources.tables import SCHEMAS

#: Values of the columns that are never missing.
FILLED = {
    "matches": {"neutral_venue": 0, "team1": "T1", "team2": "T2", "toss_winner": "T1", "toss_decision": "bat", "eliminator": "N", "umpire1": "U", "venue": "V"},
    "deliveries": {"id": 1, "inning": 1, "over": 0, "ball": 1, "non_striker": "NS", "bowler": "B", "batsman_runs": 0, "extra_runs": 0,
                   "non_boundary": 0, "is_wicket": 0, "batting_team": "T1", "bowling_team": "T2"},
    "daily_cases": {"iso_code": "AAA", "continent": "Asia", "location": "A", "reported_at": dt.datetime(2021, 6, 1)},
    "vaccination_reports": {"iso_code": "AAA", "location": "A", "reported_at": dt.datetime(2021, 6, 1)},
}


def table(spark, name: str, rows: list[dict]):
    fields = SCHEMAS[name].fields
    return spark.createDataFrame([tuple({**FILLED.get(name, {}), **r}.get(f.name) for f in fields) for r in rows], SCHEMAS[name])


def day(n: int) -> dt.date:
    """The ``n``-th day of a calendar that begins on 2021-01-01."""
    return dt.date(2021, 1, 1) + dt.timedelta(n)
