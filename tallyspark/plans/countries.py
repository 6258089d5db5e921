"""Countries day by day: cases, deaths and vaccinations in one table, and what follows from it.

Inputs: ``daily_cases`` (one report of one location's day), ``vaccination_reports`` (one vaccination report of one
location's day) and ``rollup_members`` (which countries the World and each continent consist of). Of several reports for
one day only the latest counts. A country is a location with a continent. Vaccination reports spell some locations
in other letter case or with spaces around them; names in the other tables are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numbers import percent, text_to_bigint
from tallyspark.functions.text import plain_name
from tallyspark.operators.dedup import distinct_rows, latest_per_key
from tallyspark.operators.windows import running_total, trailing_days
from tallyspark.plans import sqltext as q
from tallyspark.plans.epidemic import CASES_TEXT_COUNTS, latest_reports

VACCINATION_COUNTS = ["people_vaccinated", "new_vaccinations"]


def _latest_vaccinations(reports: DataFrame) -> DataFrame:
    """The latest vaccination report for each ``place`` (compared name) and date."""
    return latest_per_key(reports.withColumn("place", plain_name("location")), ["place", "date"], "reported_at")


def _latest_vaccinations_sql() -> str:
    return (
        "(SELECT *, lower(trim(location)) AS place FROM vaccination_reports "
        "QUALIFY row_number() OVER (PARTITION BY lower(trim(location)), date ORDER BY reported_at DESC) = 1)"
    )


# ---------------------------------------------------------------- country days


def matched_reports(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Per country and day, the whole case report as ``cases`` and the whole vaccination report, or NULL, as ``doses``."""
    latest = latest_reports(cases).where("continent IS NOT NULL").select(F.struct(*cases.columns).alias("cases"))
    doses = _latest_vaccinations(reports).select("place", "date", F.struct(*reports.columns).alias("doses"))
    same = (plain_name("cases.location") == F.col("place")) & (F.col("cases.date") == F.col("date"))
    return latest.join(doses, same, "left").select("cases", "doses")


def country_days(matched: DataFrame) -> DataFrame:
    """One row per country and day of ``matched_reports``: typed counts, doses so far, and deaths and infections in percent.

    A count that is not a number is NULL here; ``unconvertible_reports`` has the report it came from.
    """
    counts = {c: text_to_bigint(f"cases.{c}") for c in CASES_TEXT_COUNTS} | {c: text_to_bigint(f"doses.{c}") for c in VACCINATION_COUNTS}
    days = matched.select(
        *(f"cases.{c}" for c in ("location", "date", "continent", "population", "total_cases", "new_cases")),
        *(count.alias(c) for c, count in counts.items()),
    )
    return days.select(
        "*",
        running_total(F.col("new_vaccinations"), "location", "date").alias("doses_to_date"),
        percent("total_deaths", "total_cases").alias("death_pct"),
        percent("total_cases", "population").alias("infected_pct"),
    )


def unconvertible_reports(matched: DataFrame) -> DataFrame:
    """The reports behind ``country_days`` that hold a count which is not a number, unchanged.

    ``source_table`` tells where a report is from and ``failed_columns`` which counts failed. Columns that only the other
    table has are NULL. Reports that a later one replaced, or that belong to no country and day, are not looked at.
    """

    def failed(report: str, columns: list[str], table: str) -> DataFrame:
        bad = F.array_compact(
            F.array(*(F.when(F.col(f"{report}.{c}").isNotNull() & text_to_bigint(f"{report}.{c}").isNull(), F.lit(c)) for c in columns))
        )
        found = matched.select(F.lit(table).alias("source_table"), f"{report}.*", bad.alias("failed_columns"))
        return distinct_rows(found.where(F.size("failed_columns") > 0))

    return failed("cases", CASES_TEXT_COUNTS, "daily_cases").unionByName(
        failed("doses", VACCINATION_COUNTS, "vaccination_reports"), allowMissingColumns=True
    )


COUNTRY_DAYS_SQL = f"""
SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS doses_to_date,
       {q.percent("total_deaths", "total_cases")} AS death_pct, {q.percent("total_cases", "population")} AS infected_pct
FROM (SELECT c.location, c.date, c.continent, c.population, c.total_cases, c.new_cases,
             {q.bigint_of("c.total_deaths")} AS total_deaths, {q.bigint_of("c.new_deaths")} AS new_deaths,
             {q.bigint_of("v.people_vaccinated")} AS people_vaccinated, {q.bigint_of("v.new_vaccinations")} AS new_vaccinations
      FROM {q.latest_cases()} c LEFT JOIN {_latest_vaccinations_sql()} v ON v.place = lower(trim(c.location)) AND v.date = c.date
      WHERE c.continent IS NOT NULL)
"""


def vaccination_coverage_latest(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Per country, the last known number of people vaccinated, its date, and its share of the last known population.

    Each of the two is the latest value there is, even if later reports leave it out. Highest share first, countries
    without one last, ties by name.
    """
    countries = (
        cases.where("continent IS NOT NULL")
        .groupBy("location")
        .agg(F.max_by("population", F.when(F.col("population").isNotNull(), F.struct("date", "reported_at"))).alias("population"))
    )
    counted = _latest_vaccinations(reports).withColumn("people_vaccinated", text_to_bigint("people_vaccinated"))
    last = counted.where("people_vaccinated IS NOT NULL").groupBy("place").agg(F.max(F.struct("date", "people_vaccinated")).alias("last"))
    return (
        countries.join(last, plain_name("location") == F.col("place"), "left")
        .select("location", "last.date", "last.people_vaccinated", "population", percent("last.people_vaccinated", "population").alias("coverage_pct"))
        .orderBy(F.desc_nulls_last("coverage_pct"), "location")
    )


VACCINATION_COVERAGE_LATEST_SQL = f"""
WITH country AS (SELECT DISTINCT location FROM daily_cases WHERE continent IS NOT NULL),
people AS (SELECT location, population FROM daily_cases WHERE continent IS NOT NULL AND population IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC, reported_at DESC) = 1),
counted AS (SELECT place, date, {q.bigint_of("people_vaccinated")} AS people_vaccinated FROM {_latest_vaccinations_sql()}),
newest AS (SELECT * FROM counted WHERE people_vaccinated IS NOT NULL QUALIFY row_number() OVER (PARTITION BY place ORDER BY date DESC) = 1)
SELECT c.location, n.date, n.people_vaccinated, p.population, {q.percent("n.people_vaccinated", "p.population")} AS coverage_pct
FROM country c LEFT JOIN people p USING (location) LEFT JOIN newest n ON n.place = lower(trim(c.location))
ORDER BY coverage_pct DESC NULLS LAST, location
"""


def fatality_by_coverage(days: DataFrame) -> DataFrame:
    """Cases and deaths of ``country_days`` by how much of the population was vaccinated by then, in steps of ten percent.

    Between two counts the last one holds; before the first, nobody counts as vaccinated. 100 and above are one step.
    Days without a known population are left out.
    """
    so_far = Window.partitionBy("location").orderBy("date")
    coverage = F.coalesce(percent(F.last("people_vaccinated", ignorenulls=True).over(so_far), "population"), F.lit(0.0))
    step = F.least(F.floor(coverage / 10) * 10, F.lit(100))
    return (
        days.withColumn("coverage_from", step)
        .where("population <> 0")
        .groupBy("coverage_from")
        .agg(
            F.countDistinct("location").alias("countries"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
        .withColumn("fatality_pct", percent("new_deaths", "new_cases"))
        .orderBy("coverage_from")
    )


FATALITY_BY_COVERAGE_SQL = f"""
WITH day AS ({COUNTRY_DAYS_SQL}),
known AS (SELECT *, last_value(people_vaccinated IGNORE NULLS) OVER (PARTITION BY location ORDER BY date) AS vaccinated FROM day)
SELECT CAST(least(floor(coalesce({q.percent("vaccinated", "population")}, 0) / 10) * 10, 100) AS BIGINT) AS coverage_from,
       count(DISTINCT location) AS countries, count(*) AS n_days, sum(new_cases) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       {q.percent("sum(new_deaths)", "sum(new_cases)")} AS fatality_pct
FROM known WHERE population <> 0 GROUP BY coverage_from ORDER BY coverage_from
"""


# ---------------------------------------------------------------- roll-ups


def rollup_reconciliation(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Per roll-up and day with a report of its own: its figures, the sums over its members, and the gaps between them.

    ``members_reporting`` tells how many of its ``members`` have a report for the day. A sum is NULL if none has a value.
    Members' reports meet the list of members once and are added up before they meet the roll-ups' own reports.
    """
    members = distinct_rows(members.select("rollup", "location"))
    latest = latest_reports(cases).select("location", "date", F.col("new_cases").alias("cases"), text_to_bigint("new_deaths").alias("deaths"))
    summed = (
        latest.join(members, "location")
        .groupBy("rollup", "date")
        .agg(F.count(F.lit(1)).alias("members_reporting"), F.sum("cases").alias("cases_summed"), F.sum("deaths").alias("deaths_summed"))
    )
    listed = members.groupBy(F.col("rollup").alias("location")).agg(F.count(F.lit(1)).alias("members"))
    own = latest.join(listed, "location").withColumnRenamed("location", "rollup")
    return own.join(summed, ["rollup", "date"], "left").select(
        "rollup", "date", "members", F.coalesce("members_reporting", F.lit(0)).alias("members_reporting"),
        F.col("cases").alias("cases_reported"), "cases_summed", (F.col("cases") - F.col("cases_summed")).alias("cases_gap"),
        F.col("deaths").alias("deaths_reported"), "deaths_summed", (F.col("deaths") - F.col("deaths_summed")).alias("deaths_gap"),
    )


ROLLUP_RECONCILIATION_SQL = f"""
WITH day AS (SELECT location, date, new_cases AS cases, {q.bigint_of("new_deaths")} AS deaths FROM {q.latest_cases()}),
member AS (SELECT DISTINCT rollup, location FROM rollup_members)
SELECT own.location AS rollup, own.date, (SELECT count(*) FROM member WHERE rollup = own.location) AS members,
       count(d.location) AS members_reporting, any_value(own.cases) AS cases_reported, sum(d.cases) AS cases_summed,
       any_value(own.cases) - sum(d.cases) AS cases_gap, any_value(own.deaths) AS deaths_reported,
       CAST(sum(d.deaths) AS BIGINT) AS deaths_summed, CAST(any_value(own.deaths) - sum(d.deaths) AS BIGINT) AS deaths_gap
FROM day own JOIN member m ON m.rollup = own.location LEFT JOIN day d ON d.location = m.location AND d.date = own.date
GROUP BY own.location, own.date
"""


# ---------------------------------------------------------------- waves


def case_waves(cases: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Each country's waves: longest runs of calendar days whose seven-day average is at least ``threshold`` cases per million people.

    A day without a report ends a wave. ``new_cases`` adds up the days' own figures, and ``peak_date`` is the first day with the
    highest average.
    """
    average = F.avg("new_cases").over(trailing_days("location", "date", 7))
    days = latest_reports(cases).where("continent IS NOT NULL").select("location", "date", "new_cases", "population", average.alias("average"))
    high = days.where(F.when(F.col("population") != 0, F.col("average") * 1e6 / F.col("population")) >= threshold)
    # Within a run, the day and the number of high days up to it rise together.
    run = F.unix_date("date") - F.row_number().over(Window.partitionBy("location").orderBy("date"))
    return (
        high.withColumn("run", run)
        .groupBy("location", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("new_cases").alias("new_cases"),
            F.max(F.struct("average", (-F.unix_date("date")).alias("minus_day"))).alias("peak"),
        )
        .select(
            "location", "start_date", "end_date", "n_days", "new_cases", F.date_from_unix_date(-F.col("peak.minus_day")).alias("peak_date"),
            F.col("peak.average").alias("peak_avg"),
        )
    )


CASE_WAVES_SQL = f"""
WITH day AS (SELECT location, date, new_cases, population, avg(new_cases) OVER (PARTITION BY location ORDER BY date
                    RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS average
             FROM {q.latest_cases()} WHERE continent IS NOT NULL),
high AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS run
         FROM day WHERE population <> 0 AND average * 1e6 / population >= 100)
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, sum(new_cases) AS new_cases,
       arg_max(date, (average, -datediff('day', DATE '1970-01-01', date))) AS peak_date, max(average) AS peak_avg
FROM high GROUP BY location, run
"""


# ---------------------------------------------------------------- delay between cases and deaths

#: Delays in days that are tried, and the number of days that both series must share.
LONGEST_DELAY, LEAST_PAIRS = 42, 30


def death_delays(cases: DataFrame) -> DataFrame:
    """Per country, by how many days deaths trail cases, and deaths as a percentage of the cases that long before.

    Both are sums over seven days. The delay is the one at which they correlate most (ties: the shortest). A delay counts
    if at least ``LEAST_PAIRS`` days have a counterpart and neither series is flat there; without one, all is NULL.

    The deaths ``d`` days later are a window of one day, so a country's days are sorted once for all delays.
    """
    week = trailing_days("location", "date", 7)
    sums = {name: F.coalesce(F.sum(values).over(week), F.lit(0)).cast("double") for name, values in
            (("cases", F.col("new_cases")), ("deaths", text_to_bigint("new_deaths")))}
    days = latest_reports(cases).where("continent IS NOT NULL").select("location", "date", *(s.alias(name) for name, s in sums.items()))
    by_day = Window.partitionBy("location").orderBy(F.unix_date("date"))
    later = F.array(*(F.max("deaths").over(by_day.rangeBetween(d, d)) for d in range(LONGEST_DELAY + 1)))
    pairs = days.select("location", "cases", later.alias("later")).select("location", "cases", F.posexplode("later").alias("delay", "deaths"))
    tried = (
        pairs.where("deaths IS NOT NULL")
        .groupBy("location", "delay")
        .agg(
            F.try_divide(F.covar_pop("cases", "deaths"), F.stddev_pop("cases") * F.stddev_pop("deaths")).alias("correlation"),
            F.count(F.lit(1)).alias("n_pairs"),
            percent(F.sum("deaths"), F.sum("cases")).alias("fatality_pct"),
            ((F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))).alias("both_vary"),
        )
    )
    counts = (F.col("n_pairs") >= LEAST_PAIRS) & F.col("both_vary")
    best = F.max(F.when(counts, F.struct("correlation", (-F.col("delay")).alias("minus_delay"), "n_pairs", "fatality_pct")))
    return tried.groupBy("location").agg(best.alias("best")).select(
        "location", (-F.col("best.minus_delay")).cast("long").alias("delay_days"), "best.correlation", "best.n_pairs", "best.fatality_pct"
    )


DEATH_DELAYS_SQL = f"""
WITH day AS (SELECT location, date, coalesce(sum(new_cases) OVER w, 0) AS cases, coalesce(sum({q.bigint_of("new_deaths")}) OVER w, 0) AS deaths
             FROM {q.latest_cases()} WHERE continent IS NOT NULL
             WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)),
tried AS (SELECT a.location, delay, corr(a.cases, b.deaths) AS correlation, count(*) AS n_pairs, {q.percent("sum(b.deaths)", "sum(a.cases)")} AS fatality_pct
          FROM day a, range({LONGEST_DELAY + 1}) r(delay), day b WHERE b.location = a.location AND b.date = a.date + CAST(delay AS INTEGER)
          GROUP BY a.location, delay
          HAVING count(*) >= {LEAST_PAIRS} AND min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths))
SELECT location, delay AS delay_days, correlation, n_pairs, fatality_pct
FROM (SELECT DISTINCT location FROM day)
LEFT JOIN (SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY location ORDER BY correlation DESC, delay) = 1) USING (location)
"""


# ---------------------------------------------------------------- history

HISTORY_FIGURES = ["continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]


def case_report_history(cases: DataFrame) -> DataFrame:
    """Every published version of each location's figures for a day, with the time from and until which it was current.

    A report that repeats the figures of the one before it starts no new version. ``valid_to`` is NULL for the version that is
    still current. Death counts become integers first.
    """
    typed = cases.withColumns({c: text_to_bigint(c) for c in CASES_TEXT_COUNTS})
    reports = distinct_rows(typed.select("location", "date", "reported_at", F.struct(*HISTORY_FIGURES).alias("figures")))
    in_order = Window.partitionBy("location", "date").orderBy("reported_at")
    changed = reports.withColumn("before", F.lag("figures").over(in_order)).where(~F.col("figures").eqNullSafe(F.col("before")))
    return changed.select(
        "location", "date", F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(in_order).alias("valid_to"), "figures.*"
    )


def known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The figures of ``case_report_history`` as they were known at ``moment``: at most one row per location and day."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


CASE_REPORT_HISTORY_SQL = f"""
WITH report AS (SELECT DISTINCT location, date, reported_at, continent, population, total_cases, new_cases,
                       {q.bigint_of("total_deaths")} AS total_deaths, {q.bigint_of("new_deaths")} AS new_deaths FROM daily_cases),
version AS (SELECT *, row(continent, population, total_cases, new_cases, total_deaths, new_deaths) AS figures FROM report
            QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY location, date ORDER BY reported_at))
SELECT location, date, reported_at AS valid_from, lead(reported_at) OVER (PARTITION BY location, date ORDER BY reported_at) AS valid_to,
       continent, population, total_cases, new_cases, total_deaths, new_deaths
FROM version
"""


# ---------------------------------------------------------------- forecast

#: Days that are forecast, weeks from which the share of each weekday is taken, and the most a week may grow or shrink.
FORECAST_DAYS, SHARE_WEEKS, MOST_GROWTH = 14, 8, 2.0


def case_forecast(cases: DataFrame) -> DataFrame:
    """Each country's new cases for the next 14 days, and what the same method would have said about the last 14.

    A week is forecast as the last week's cases times its growth over the week before, and split over its days as the last
    eight weeks were, since many countries report once a week. ``new_cases`` is the reported number, NULL if there is none. Forecasts
    for the last 14 days use no report of those days. They are 0 where nothing was reported before, and never NULL.
    """
    latest = latest_reports(cases).where("continent IS NOT NULL").select("location", "date", "new_cases")
    starts = F.array("last", F.date_sub("last", FORECAST_DAYS))
    seen = (
        latest.withColumn("last", F.max("date").over(Window.partitionBy("location")))
        .select("*", F.explode(starts).alias("start"))
        .withColumn("age", F.datediff("start", "date"))
    )

    def total(days: Column) -> Column:
        return F.coalesce(F.sum(F.when(days, F.col("new_cases"))), F.lit(0.0))

    recent = F.col("age").between(0, 7 * SHARE_WEEKS - 1)
    known = seen.groupBy("location", "start").agg(
        F.array(*(total(recent & (F.col("age") % 7 == day)) for day in range(7))).alias("by_weekday"),
        total(F.col("age").between(0, 6)).alias("week"),
        total(F.col("age").between(7, 13)).alias("week_before"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))).alias("ahead")
    growth = F.greatest(F.lit(1 / MOST_GROWTH), F.least(F.lit(MOST_GROWTH), (F.col("week") + 1) / F.greatest(F.col("week_before") + 1, F.lit(1.0))))
    its_cases = F.get("by_weekday", F.pmod(-F.col("ahead"), F.lit(7)))
    all_cases = F.aggregate("by_weekday", F.lit(0.0), lambda a, b: a + b)
    share = F.when(all_cases > 0, its_cases / all_cases)
    expected = share * F.col("week") * F.pow(growth, F.ceil(F.col("ahead") / 7))
    days = known.select("*", ahead).select(
        "location", F.date_add("start", F.col("ahead")).alias("date"), F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast")
    )
    return days.join(latest, ["location", "date"], "left").select("location", "date", "new_cases", "forecast")
