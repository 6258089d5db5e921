"""Analyses of daily epidemic reports.

Inputs: ``daily_cases`` (one report of one location's day; death counts as
text) and ``daily_vaccinations`` (doses and tests as text). Rows with a NULL
``continent`` are roll-ups (World, continents); "countries" means the others.

Reports can be repeated or revised. The analyses that mirror the classic
exploratory queries use every row as it stands; the ones built on
``latest_reports`` first keep one report per location and day.

Each function takes DataFrames and returns a lazy DataFrame. The ``*_SQL``
constant after each one states the same result in DuckDB SQL over tables
registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import percent, text_to_bigint, text_to_double
from tallyspark.operators.dedup import latest_per_key
from tallyspark.operators.frequency import most_frequent_value
from tallyspark.operators.joins import join_suffixed
from tallyspark.operators.profile import null_counts
from tallyspark.operators.quality import conversion_losses, convert_or_quarantine
from tallyspark.operators.windows import previous_max, running_total, trailing_days
from tallyspark.plans import sqltext as q
from tallyspark.sources.views import read_view, store_view


def _country():
    """Country rows: a roll-up (World, a continent) has no continent."""
    return F.col("continent").isNotNull()

CASES_TEXT_COUNTS = ["total_deaths", "new_deaths"]
VACCINATION_TEXT_COUNTS = ["new_tests", "total_vaccinations", "people_vaccinated", "new_vaccinations"]

# Name of the stored view of per-continent peaks.
CONTINENT_PEAK_VIEW = "totalcountworld"


def most_reported_location(cases: DataFrame) -> Column:
    """Location with the most reports (ties: smallest name); the default location parameter."""
    return most_frequent_value(cases, "location")


# ---------------------------------------------------------------- raw reports


def cases_scan(cases: DataFrame) -> DataFrame:
    """Every row and column of the case reports, unchanged."""
    return cases


CASES_SCAN_SQL = "SELECT * FROM daily_cases"


def cases_timeline(cases: DataFrame) -> DataFrame:
    """Core daily measures of every location, ordered by location then date."""
    return cases.select("location", "date", "total_cases", "new_cases", "total_deaths", "population").orderBy(
        "location", "date"
    )


CASES_TIMELINE_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM daily_cases ORDER BY location, date
"""


def _with_death_pct(cases: DataFrame) -> DataFrame:
    return cases.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        "population",
        percent(text_to_double("total_deaths"), "total_cases").alias("death_pct"),
    )


def fatality_rate_daily(cases: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases on every report, by location then date.

    Death counts are text; decimal text is read as a number and anything else
    gives a NULL percentage, as does a zero case count.
    """
    return _with_death_pct(cases).orderBy("location", "date")


_DEATH_PCT = q.percent(q.double_of("total_deaths"), "total_cases")

FATALITY_RATE_DAILY_SQL = f"""
SELECT location, date, total_cases, total_deaths, population, {_DEATH_PCT} AS death_pct
FROM daily_cases ORDER BY location, date
"""


def fatality_rate_location(cases: DataFrame, location: str | None = None) -> DataFrame:
    """``fatality_rate_daily`` for one location (exact name), by date.

    Without a ``location`` the most-reported location is used.
    """
    if location is None:
        location = most_reported_location(cases)
    return _with_death_pct(cases.where(F.col("location") == F.lit(location))).orderBy("date")


FATALITY_RATE_LOCATION_SQL = f"""
SELECT location, date, total_cases, total_deaths, population, {_DEATH_PCT} AS death_pct
FROM daily_cases WHERE location = {q.MOST_REPORTED_LOCATION} ORDER BY date
"""


def infection_rate_location(cases: DataFrame, location: str | None = None) -> DataFrame:
    """Cumulative cases as a percentage of population for one location, by date.

    Without a ``location`` the most-reported location is used.
    """
    if location is None:
        location = most_reported_location(cases)
    return (
        cases.where(F.col("location") == F.lit(location))
        .select(
            "location",
            "date",
            "total_cases",
            "population",
            percent("total_cases", "population").alias("infected_pct"),
        )
        .orderBy("date")
    )


INFECTION_RATE_LOCATION_SQL = f"""
SELECT location, date, total_cases, population, {q.percent('total_cases', 'population')} AS infected_pct
FROM daily_cases WHERE location = {q.MOST_REPORTED_LOCATION} ORDER BY date
"""


# ---------------------------------------------------------------- peaks


def peak_infection_rate(cases: DataFrame) -> DataFrame:
    """Per (location, population): peak cases and peak cases-to-population percentage.

    Roll-ups included; a NULL population is its own group. Highest rate first,
    NULL rates last, ties by location then population.
    """
    return (
        cases.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("peak_cases"),
            F.max(percent("total_cases", "population")).alias("infected_pct"),
        )
        .orderBy(F.desc_nulls_last("infected_pct"), "location", "population")
    )


PEAK_INFECTION_RATE_SQL = f"""
SELECT location, population, max(total_cases) AS peak_cases,
       max({q.percent('total_cases', 'population')}) AS infected_pct
FROM daily_cases GROUP BY location, population
ORDER BY infected_pct DESC NULLS LAST, location, population NULLS FIRST
"""


def peak_deaths_by_country(cases: DataFrame) -> DataFrame:
    """Per country, the largest death count after integer conversion, highest first.

    The maximum is numeric ('10' beats '9'); text that does not convert is ignored.
    """
    return (
        cases.where(_country())
        .groupBy("location")
        .agg(F.max(text_to_bigint("total_deaths")).alias("peak_deaths"))
        .orderBy(F.desc_nulls_last("peak_deaths"), "location")
    )


PEAK_DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, max({q.bigint_of('total_deaths')}) AS peak_deaths
FROM daily_cases WHERE continent IS NOT NULL GROUP BY location
ORDER BY peak_deaths DESC NULLS LAST, location
"""


def peak_cases_by_country(cases: DataFrame) -> DataFrame:
    """Per country, the largest cumulative case count reported (a peak, not the latest value)."""
    return (
        cases.where(_country())
        .groupBy("location")
        .agg(F.max("total_cases").alias("peak_cases"))
        .orderBy(F.desc_nulls_last("peak_cases"), "location")
    )


PEAK_CASES_BY_COUNTRY_SQL = """
SELECT location, max(total_cases) AS peak_cases
FROM daily_cases WHERE continent IS NOT NULL GROUP BY location
ORDER BY peak_cases DESC NULLS LAST, location
"""


def _continent_peaks(cases: DataFrame) -> DataFrame:
    return cases.where(_country()).groupBy("continent").agg(F.max("total_cases").alias("peak_cases"))


def peak_cases_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent, the largest case count of any single country row (not a continent total)."""
    return _continent_peaks(cases).orderBy(F.desc_nulls_last("peak_cases"), "continent")


_CONTINENT_PEAKS = """
SELECT continent, max(total_cases) AS peak_cases
FROM daily_cases WHERE continent IS NOT NULL GROUP BY continent
"""

PEAK_CASES_BY_CONTINENT_SQL = _CONTINENT_PEAKS + "ORDER BY peak_cases DESC NULLS LAST, continent\n"


def continent_peak_view(cases: DataFrame, view_name: str = CONTINENT_PEAK_VIEW) -> DataFrame:
    """Store the per-continent peaks (unsorted) as a session view, then read the view back."""
    store_view(_continent_peaks(cases), view_name)
    return read_view(cases.sparkSession, view_name)


CONTINENT_PEAK_VIEW_SQL = _CONTINENT_PEAKS


def global_totals(cases: DataFrame) -> DataFrame:
    """One row over all country rows: summed new cases, summed new deaths, deaths per 100 cases."""
    sums = cases.where(_country()).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(text_to_bigint("new_deaths")).alias("total_deaths"),
    )
    return sums.withColumn("death_pct", percent("total_deaths", "total_cases"))


GLOBAL_TOTALS_SQL = f"""
SELECT total_cases, total_deaths, {q.percent('total_deaths', 'total_cases')} AS death_pct
FROM (SELECT sum(new_cases) AS total_cases, CAST(sum({q.bigint_of('new_deaths')}) AS BIGINT) AS total_deaths
      FROM daily_cases WHERE continent IS NOT NULL)
"""


def country_fatality_ratio(cases: DataFrame) -> DataFrame:
    """Per country, peak deaths as a percentage of peak cases, highest first."""
    return (
        cases.where(_country())
        .groupBy("location")
        .agg(
            F.max(text_to_bigint("total_deaths")).alias("peak_deaths"),
            F.max("total_cases").alias("peak_cases"),
        )
        .withColumn("fatality_pct", percent("peak_deaths", "peak_cases"))
        .orderBy(F.desc_nulls_last("fatality_pct"), "location")
    )


COUNTRY_FATALITY_RATIO_SQL = f"""
SELECT location, peak_deaths, peak_cases, {q.percent('peak_deaths', 'peak_cases')} AS fatality_pct
FROM (SELECT location, max({q.bigint_of('total_deaths')}) AS peak_deaths, max(total_cases) AS peak_cases
      FROM daily_cases WHERE continent IS NOT NULL GROUP BY location)
ORDER BY fatality_pct DESC NULLS LAST, location
"""


# ---------------------------------------------------------------- cases joined to vaccinations


def cases_with_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every case report paired with every vaccination report of the same location and date.

    Keys appear once; the vaccination side's ``iso_code`` and ``continent``
    become ``iso_code_right`` and ``continent_right``.
    """
    return join_suffixed(cases, vaccinations, ["location", "date"], "inner")


CASES_WITH_VACCINATIONS_SQL = """
SELECT c.location, c.date, c.iso_code, c.continent, c.population, c.total_cases, c.new_cases,
       c.total_deaths, c.new_deaths, c.reported_at, v.iso_code AS iso_code_right,
       v.continent AS continent_right, v.new_tests, v.total_vaccinations, v.people_vaccinated,
       v.new_vaccinations
FROM daily_cases c JOIN daily_vaccinations v ON c.location = v.location AND c.date = v.date
"""


def cumulative_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of doses per country over the joined reports, by location then date.

    The join comes first, so doses on dates missing from the case reports do
    not count and repeated reports on either side multiply. Reports sharing a
    date share a total.

    The pairs are built only for the output. Their doses on a day are the
    number of that day's case rows times the sum of its doses, so the running
    window needs just these two figures, at most one row per location and
    calendar day. Its totals join to the case rows, and these to the doses.
    Both are inner joins, whose skewed partitions adaptive execution can split.
    """
    case_rows = cases.where(_country()).select("continent", "location", "date", "population")
    dose_rows = vaccinations.select("location", "date", "new_vaccinations")
    case_days = case_rows.groupBy("location", "date").agg(F.count(F.lit(1)).alias("_reports"))
    dose_days = dose_rows.groupBy("location", "date").agg(F.sum(text_to_bigint("new_vaccinations")).alias("_doses"))
    day_totals = case_days.join(dose_days, ["location", "date"], "inner").select(
        "location", "date", (F.col("_reports") * F.col("_doses")).alias("_day_doses")
    )
    running = day_totals.select(
        "location",
        "date",
        running_total(F.col("_day_doses"), "location", "date").alias("cumulative_vaccinations"),
    )
    return (
        case_rows.join(running, ["location", "date"], "inner")
        .join(dose_rows, ["location", "date"], "inner")
        .select("continent", "location", "date", "population", "new_vaccinations", "cumulative_vaccinations")
        .orderBy("location", "date")
    )


_CUMULATIVE = f"""
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       CAST(sum({q.bigint_of('v.new_vaccinations')}) OVER (PARTITION BY c.location ORDER BY c.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_vaccinations
FROM daily_cases c JOIN daily_vaccinations v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL
"""

CUMULATIVE_VACCINATIONS_SQL = f"SELECT * FROM ({_CUMULATIVE}) ORDER BY location, date"


def vaccinated_pct_rolling(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """``cumulative_vaccinations`` plus doses so far per 100 people (may pass 100: doses, not people)."""
    return cumulative_vaccinations(cases, vaccinations).withColumn(
        "vaccinated_pct", percent("cumulative_vaccinations", "population")
    )


VACCINATED_PCT_ROLLING_SQL = f"""
SELECT *, {q.percent('cumulative_vaccinations', 'population')} AS vaccinated_pct
FROM ({_CUMULATIVE}) ORDER BY location, date
"""


# ---------------------------------------------------------------- latest report per day


def latest_reports(cases: DataFrame) -> DataFrame:
    """One report per (location, date): the one published last.

    Superseded and repeated reports are dropped inside each map task before
    the shuffle by (location, date). Analyses that go on to work per location
    shuffle these rows again by location: after this step a location holds at
    most one row per calendar day, so no task grows with the table or with
    the number of copies.
    """
    return latest_per_key(cases, ["location", "date"], "reported_at")


daily_cases_latest = latest_reports

DAILY_CASES_LATEST_SQL = f"SELECT * FROM {q.latest_cases()}"


def cases_downward_corrections(cases: DataFrame) -> DataFrame:
    """Days on which a location's cumulative cases fall below its peak on earlier dates."""
    latest = latest_reports(cases)
    with_peak = latest.select(
        "location",
        "date",
        "total_cases",
        previous_max(F.col("total_cases"), "location", "date").alias("previous_peak"),
    )
    return with_peak.where(F.col("total_cases") < F.col("previous_peak")).withColumn(
        "shortfall", F.col("previous_peak") - F.col("total_cases")
    )


CASES_DOWNWARD_CORRECTIONS_SQL = f"""
SELECT location, date, total_cases, previous_peak, previous_peak - total_cases AS shortfall
FROM (SELECT location, date, total_cases,
             max(total_cases) OVER (PARTITION BY location ORDER BY date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_peak
      FROM {q.latest_cases()})
WHERE total_cases < previous_peak
"""


def continent_case_totals(cases: DataFrame) -> DataFrame:
    """Per continent, summed new cases of its country reports (latest per day) and its location count."""
    latest = latest_reports(cases).where(_country())
    return (
        latest.groupBy("continent")
        .agg(F.sum("new_cases").alias("total_cases"), F.count_distinct("location").alias("n_locations"))
        .orderBy(F.desc_nulls_last("total_cases"), "continent")
    )


CONTINENT_CASE_TOTALS_SQL = f"""
SELECT continent, sum(new_cases) AS total_cases, count(DISTINCT location) AS n_locations
FROM {q.latest_cases()} WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_cases DESC NULLS LAST, continent
"""


def weekly_new_cases(cases: DataFrame) -> DataFrame:
    """New cases per location and Monday-based calendar week, with the number of days reported."""
    latest = latest_reports(cases)
    return latest.groupBy("location", F.trunc("date", "week").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).alias("n_days")
    )


WEEKLY_NEW_CASES_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases, count(*) AS n_days
FROM {q.latest_cases()} GROUP BY location, week_start
"""


def seven_day_average_cases(cases: DataFrame) -> DataFrame:
    """Mean of new cases over the seven calendar days ending on each report's date."""
    latest = latest_reports(cases)
    week = trailing_days("location", "date", 7)
    return latest.select(
        "location",
        "date",
        "new_cases",
        F.avg("new_cases").over(week).alias("avg_new_cases"),
        F.count("new_cases").over(week).alias("n_values"),
    )


SEVEN_DAY_AVERAGE_CASES_SQL = f"""
SELECT location, date, new_cases,
       avg(new_cases) OVER w AS avg_new_cases, count(new_cases) OVER w AS n_values
FROM {q.latest_cases()}
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""


def peak_new_cases_day(cases: DataFrame) -> DataFrame:
    """Per country, the largest daily new cases and the earliest day it occurred.

    One aggregation: the largest (new_cases, -day) pair is the peak value on
    its earliest day. The table is read once and shuffled by location and date
    to pick the latest reports; only one row per task and location is shuffled
    again for the peaks.
    """
    latest = latest_reports(cases).where(_country() & F.col("new_cases").isNotNull())
    best = F.max(F.struct(F.col("new_cases").alias("value"), (-F.unix_date("date")).alias("minus_day")))
    return (
        latest.groupBy("location")
        .agg(best.alias("_best"))
        .select(
            "location",
            F.date_from_unix_date(-F.col("_best.minus_day")).alias("peak_date"),
            F.col("_best.value").alias("peak_new_cases"),
        )
        .orderBy(F.desc("peak_new_cases"), "location")
    )


PEAK_NEW_CASES_DAY_SQL = f"""
WITH latest AS (SELECT * FROM {q.latest_cases()} WHERE continent IS NOT NULL AND new_cases IS NOT NULL),
     peaks AS (SELECT location, max(new_cases) AS peak_new_cases FROM latest GROUP BY location)
SELECT p.location, min(l.date) AS peak_date, p.peak_new_cases
FROM latest l JOIN peaks p ON l.location = p.location AND l.new_cases = p.peak_new_cases
GROUP BY p.location, p.peak_new_cases
ORDER BY peak_new_cases DESC, location
"""


# ---------------------------------------------------------------- data quality


def daily_cases_null_counts(cases: DataFrame) -> DataFrame:
    """Missing values per column of the case reports."""
    return null_counts(cases)


DAILY_CASES_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(iso_code) AS iso_code, count(*) - count(continent) AS continent,
         count(*) - count(location) AS location, count(*) - count(date) AS date,
         count(*) - count(CASE WHEN NOT isnan(population) THEN 1 END) AS population,
         count(*) - count(CASE WHEN NOT isnan(total_cases) THEN 1 END) AS total_cases,
         count(*) - count(CASE WHEN NOT isnan(new_cases) THEN 1 END) AS new_cases,
         count(*) - count(total_deaths) AS total_deaths, count(*) - count(new_deaths) AS new_deaths,
         count(*) - count(reported_at) AS reported_at
         FROM daily_cases)
ON COLUMNS(*) INTO NAME column_name VALUE n_nulls
"""


def daily_vaccinations_null_counts(vaccinations: DataFrame) -> DataFrame:
    """Missing values per column of the vaccination reports."""
    return null_counts(vaccinations)


DAILY_VACCINATIONS_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(iso_code) AS iso_code, count(*) - count(continent) AS continent,
         count(*) - count(location) AS location, count(*) - count(date) AS date,
         count(*) - count(new_tests) AS new_tests, count(*) - count(total_vaccinations) AS total_vaccinations,
         count(*) - count(people_vaccinated) AS people_vaccinated,
         count(*) - count(new_vaccinations) AS new_vaccinations
         FROM daily_vaccinations)
ON COLUMNS(*) INTO NAME column_name VALUE n_nulls
"""


def numeric_text_losses(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """For each count stored as text: values present, values failing integer conversion, fractional values."""
    return conversion_losses(cases, "daily_cases", CASES_TEXT_COUNTS).unionByName(
        conversion_losses(vaccinations, "daily_vaccinations", VACCINATION_TEXT_COUNTS)
    )


def _losses_sql(table: str, column: str) -> str:
    conv = q.bigint_of(column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n_text, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {conv} IS NULL) AS n_failed, "
        f"count(*) FILTER (WHERE {conv} IS NOT NULL AND {q.has_fraction(column)}) AS n_fraction "
        f"FROM {table}"
    )


NUMERIC_TEXT_LOSSES_SQL = "\nUNION ALL\n".join(
    [_losses_sql("daily_cases", c) for c in CASES_TEXT_COUNTS]
    + [_losses_sql("daily_vaccinations", c) for c in VACCINATION_TEXT_COUNTS]
)


def daily_cases_typed(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Death counts converted to integers; rows whose text does not convert go to a quarantine."""
    return convert_or_quarantine(cases, CASES_TEXT_COUNTS)


def _typed_sql(table: str, columns: list[str], all_columns: list[str]) -> str:
    select = ", ".join(q.bigint_of(c) + f" AS {c}" if c in columns else c for c in all_columns)
    good = " AND ".join(f"({c} IS NULL OR {q.bigint_of(c)} IS NOT NULL)" for c in columns)
    return f"SELECT {select} FROM {table} WHERE {good}"


DAILY_CASES_TYPED_SQL = _typed_sql(
    "daily_cases",
    CASES_TEXT_COUNTS,
    ["iso_code", "continent", "location", "date", "population", "total_cases", "new_cases",
     "total_deaths", "new_deaths", "reported_at"],
)


def daily_vaccinations_typed(vaccinations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All four text counts converted to integers; rows with any failure go to a quarantine."""
    return convert_or_quarantine(vaccinations, VACCINATION_TEXT_COUNTS)


DAILY_VACCINATIONS_TYPED_SQL = _typed_sql(
    "daily_vaccinations",
    VACCINATION_TEXT_COUNTS,
    ["iso_code", "continent", "location", "date", *VACCINATION_TEXT_COUNTS],
)


def vaccination_report_conflicts(vaccinations: DataFrame) -> DataFrame:
    """Location-days with at least two different vaccination reports.

    Identical rows are counted map-side first, so copies collapse before the
    shuffle; the per-day counts then work on distinct rows, with their own
    partial aggregation.
    """
    per_row = vaccinations.groupBy(*vaccinations.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("location", "date")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )


VACCINATION_REPORT_CONFLICTS_SQL = """
SELECT location, date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS copies FROM daily_vaccinations GROUP BY ALL)
GROUP BY location, date HAVING count(*) >= 2
"""


def unmatched_vaccination_locations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination locations with no exact counterpart among case locations, with a near match.

    ``close_match`` is a case location equal after trimming and lower-casing
    (the smallest if several). Only distinct names are shuffled.
    """
    case_names = cases.select("location").distinct()
    per_name = vaccinations.groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = per_name.join(case_names, "location", "left_anti")
    normal = case_names.groupBy(F.lower(F.trim("location")).alias("_key")).agg(
        F.min("location").alias("close_match")
    )
    return unmatched.join(normal, F.lower(F.trim(unmatched["location"])) == normal["_key"], "left").select(
        unmatched["location"], "n_rows", "close_match"
    )


UNMATCHED_VACCINATION_LOCATIONS_SQL = """
WITH names AS (SELECT DISTINCT location FROM daily_cases),
     per_name AS (SELECT location, count(*) AS n_rows FROM daily_vaccinations GROUP BY location),
     normal AS (SELECT lower(trim(location)) AS key, min(location) AS close_match FROM names GROUP BY key)
SELECT p.location, p.n_rows, n.close_match
FROM per_name p LEFT JOIN normal n ON lower(trim(p.location)) = n.key
WHERE NOT EXISTS (SELECT 1 FROM names WHERE names.location = p.location)
"""


def death_rate_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent, summed new deaths over summed new cases of its country rows, in percent.

    Uses the latest report per location and day, so revisions and repeats
    count once. New deaths are converted from text like every death count.
    Highest rate first, NULLs last, ties by continent.
    """
    latest = latest_reports(cases).where(_country())
    return (
        latest.groupBy("continent")
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(text_to_bigint("new_deaths")).alias("total_deaths"),
        )
        .withColumn("death_pct", percent("total_deaths", "total_cases"))
        .orderBy(F.desc_nulls_last("death_pct"), "continent")
    )


DEATH_RATE_BY_CONTINENT_SQL = f"""
SELECT continent, total_cases, total_deaths, {q.percent('total_deaths', 'total_cases')} AS death_pct
FROM (SELECT continent, sum(new_cases) AS total_cases, CAST(sum({q.bigint_of('new_deaths')}) AS BIGINT) AS total_deaths
      FROM {q.latest_cases()} WHERE continent IS NOT NULL GROUP BY continent)
ORDER BY death_pct DESC NULLS LAST, continent
"""


# ---------------------------------------------------------------- revisions and tests


def report_revisions(cases: DataFrame) -> DataFrame:
    """Per location, how often and by how much the last report of a day differs from its first.

    ``n_reissued`` counts days published more than once, ``n_revised`` those whose new cases or deaths changed; a
    value that appears or vanishes is a change of unknown size. Copies collapse map-side, by location and day.
    """
    days = (
        cases.withColumn("deaths", text_to_bigint("new_deaths"))
        .groupBy("location", "date")
        .agg(
            (F.min("reported_at") < F.max("reported_at")).alias("reissued"),
            *(pick(c, "reported_at").alias(f"{when}_{c}") for c in ("new_cases", "deaths") for when, pick in (("first", F.min_by), ("last", F.max_by))),
        )
    )
    revised = ~(F.col("first_new_cases").eqNullSafe(F.col("last_new_cases")) & F.col("first_deaths").eqNullSafe(F.col("last_deaths")))
    cases_change = F.col("last_new_cases") - F.col("first_new_cases")
    by_location = days.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("reissued").alias("n_reissued"),
        F.count_if(revised).alias("n_revised"),
        F.coalesce(F.sum(cases_change), F.lit(0.0)).alias("cases_change"),
        F.coalesce(F.sum(F.col("last_deaths") - F.col("first_deaths")), F.lit(0)).alias("deaths_change"),
        F.coalesce(F.max(F.abs(cases_change)), F.lit(0.0)).alias("largest_cases_change"),
    )
    return by_location.select(
        "location", "n_days", "n_reissued", "n_revised", percent("n_revised", "n_days").alias("revised_pct"),
        "cases_change", "deaths_change", "largest_cases_change",
    )


REPORT_REVISIONS_SQL = f"""
WITH r AS (SELECT location, date, reported_at, new_cases, {q.bigint_of("new_deaths")} AS deaths FROM daily_cases),
first AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at) = 1),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1)
SELECT last.location, count(*) AS n_days, count(*) FILTER (WHERE first.reported_at <> last.reported_at) AS n_reissued,
       count(*) FILTER (WHERE first.new_cases IS DISTINCT FROM last.new_cases OR first.deaths IS DISTINCT FROM last.deaths) AS n_revised,
       n_revised / n_days * 100.0 AS revised_pct,
       coalesce(sum(last.new_cases - first.new_cases), 0) AS cases_change,
       CAST(coalesce(sum(last.deaths - first.deaths), 0) AS BIGINT) AS deaths_change,
       coalesce(max(abs(last.new_cases - first.new_cases)), 0) AS largest_cases_change
FROM first JOIN last ON first.location IS NOT DISTINCT FROM last.location AND first.date IS NOT DISTINCT FROM last.date
GROUP BY last.location
"""


def test_positivity_weekly(cases: DataFrame, vaccination_reports: DataFrame) -> DataFrame:
    """New cases as a percentage of new tests per location and Monday-based week.

    Both come from the latest report of each day, and only days with both count. Test reports spell some locations in
    other letter case or with spaces around them.
    """
    place = F.lower(F.trim("location"))
    tests = latest_per_key(
        vaccination_reports.select(place.alias("place"), "date", "reported_at", text_to_bigint("new_tests").alias("new_tests")),
        ["place", "date"], "reported_at",
    )
    latest = latest_reports(cases.select("location", "date", "reported_at", "new_cases")).withColumn("place", place)
    days = latest.drop("reported_at").join(tests, ["place", "date"]).where("new_cases IS NOT NULL AND new_tests IS NOT NULL")
    return (
        days.groupBy("location", F.trunc("date", "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("new_cases").alias("new_cases"), F.sum("new_tests").alias("new_tests"))
        .withColumn("positivity_pct", percent("new_cases", "new_tests"))
    )


TEST_POSITIVITY_WEEKLY_SQL = f"""
SELECT location, week_start, n_days, new_cases, new_tests, {q.percent("new_cases", "new_tests")} AS positivity_pct
FROM (SELECT c.location, CAST(date_trunc('week', c.date) AS DATE) AS week_start, count(*) AS n_days,
             sum(c.new_cases) AS new_cases, CAST(sum(t.new_tests) AS BIGINT) AS new_tests
      FROM {q.latest_cases()} c
      JOIN (SELECT lower(trim(location)) AS place, date, {q.bigint_of("new_tests")} AS new_tests FROM vaccination_reports
            QUALIFY row_number() OVER (PARTITION BY lower(trim(location)), date ORDER BY reported_at DESC) = 1) t
        ON t.place = lower(trim(c.location)) AND t.date = c.date
      WHERE c.new_cases IS NOT NULL AND t.new_tests IS NOT NULL GROUP BY ALL)
"""
