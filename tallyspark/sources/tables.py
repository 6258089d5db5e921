"""The input tables: their declared schemas and how to read them.

Parquet files describe themselves, so ``read_table`` keeps every column the
file has (analyses such as the null profile and the plain scan must pass
unknown columns through). The declared schemas are used where no file schema
exists: CSV files and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One report of one location's day. Death counts arrive as text.
DAILY_CASES = _schema(
    ("iso_code", _S),
    ("continent", _S),
    ("location", _S),
    ("date", T.DateType()),
    ("population", _D),
    ("total_cases", _D),
    ("new_cases", _D),
    ("total_deaths", _S),
    ("new_deaths", _S),
    ("reported_at", T.TimestampType()),
)

# One vaccination report of one location's day. All counts arrive as text.
DAILY_VACCINATIONS = _schema(
    ("iso_code", _S),
    ("continent", _S),
    ("location", _S),
    ("date", T.DateType()),
    ("new_tests", _S),
    ("total_vaccinations", _S),
    ("people_vaccinated", _S),
    ("new_vaccinations", _S),
)

# One row per match. The match day is text and is parsed on demand.
MATCHES = _schema(
    ("id", _L),
    ("city", _S),
    ("date", _S),
    ("player_of_match", _S),
    ("venue", _S),
    ("neutral_venue", _L),
    ("team1", _S),
    ("team2", _S),
    ("toss_winner", _S),
    ("toss_decision", _S),
    ("winner", _S),
    ("result", _S),
    ("result_margin", _D),
    ("eliminator", _S),
    ("method", _S),
    ("umpire1", _S),
    ("umpire2", _S),
)

# One row per ball bowled; ``id`` is the match.
DELIVERIES = _schema(
    ("id", _L),
    ("inning", _L),
    ("over", _L),
    ("ball", _L),
    ("batsman", _S),
    ("non_striker", _S),
    ("bowler", _S),
    ("batsman_runs", _L),
    ("extra_runs", _L),
    ("total_runs", _L),
    ("non_boundary", _L),
    ("is_wicket", _L),
    ("dismissal_kind", _S),
    ("player_dismissed", _S),
    ("fielder", _S),
    ("extras_type", _S),
    ("batting_team", _S),
    ("bowling_team", _S),
)

# The vaccination feed with the time at which each report was published.
VACCINATION_REPORTS = T.StructType([*DAILY_VACCINATIONS.fields, T.StructField("reported_at", T.TimestampType(), True)])

# One country that belongs to a roll-up (the World or a continent).
ROLLUP_MEMBERS = _schema(("rollup", _S), ("location", _S))

# One renaming of a side.
SIDE_RENAMES = _schema(("old_name", _S), ("new_name", _S), ("first_season", _L))

SCHEMAS: dict[str, T.StructType] = {
    "daily_cases": DAILY_CASES,
    "daily_vaccinations": DAILY_VACCINATIONS,
    "vaccination_reports": VACCINATION_REPORTS,
    "rollup_members": ROLLUP_MEMBERS,
    "matches": MATCHES,
    "deliveries": DELIVERIES,
    "side_renames": SIDE_RENAMES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``data_dir``; lazy, so filters and column pruning reach the file."""
    return spark.read.parquet(table_path(data_dir, name))
