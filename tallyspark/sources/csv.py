"""Headed CSV files read with a declared schema and a list of missing-value tokens.

Spark's CSV reader knows one ``nullValue``. Files exported from data frame
tools mark missing values in many ways (``NA``, ``N/A``, ``NULL``, ``NaN``...),
and one stray token makes an integer column unreadable. So the file is read
with the declared column names but every column as text (no inference pass),
fields equal to a token become NULL, and only then are columns cast to their
declared types. Everything stays in one scan and one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The missing-value markers of common CSV exports, matched against the whole
# field: empty, NA, N/A, n/a, <NA>, #NA, #N/A, #N/A N/A, NULL, null, None,
# NaN, nan, -NaN, -nan, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quoting rules shared by the reader and any writer that feeds it: fields with
# commas or quotes are quoted and inner quotes are doubled; surrounding spaces
# are data, not padding.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
    )


def _cleaned(name: str, missing_tokens: tuple[str, ...]):
    text = F.col(f"`{name}`")
    return F.when(~text.isin(*[F.lit(t) for t in missing_tokens]), text)


def infer_schema(
    spark: SparkSession, path: str, missing_tokens: tuple[str, ...] = MISSING_TOKENS, multi_line: bool = False
) -> T.StructType:
    """Column names from the header and, per column, the narrowest of bigint, double and string
    that holds every value once missing-value tokens are NULL.

    One aggregation pass over the files decides every column at once, so a
    stray ``NA`` in a numeric column no longer turns it into text.
    """
    raw = _reader(spark, multi_line).option("inferSchema", "false").csv(path)
    checks = []
    for i, name in enumerate(raw.columns):
        value = _cleaned(name, missing_tokens)
        checks += [
            F.count_if(value.isNotNull() & value.try_cast("bigint").isNull()).alias(f"l{i}"),
            F.count_if(value.isNotNull() & value.try_cast("double").isNull()).alias(f"d{i}"),
            F.count(value).alias(f"n{i}"),
        ]
    counts = raw.agg(*checks).first()
    fields = []
    for i, name in enumerate(raw.columns):
        if counts[f"n{i}"] and counts[f"l{i}"] == 0:
            dtype = T.LongType()
        elif counts[f"n{i}"] and counts[f"d{i}"] == 0:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV at ``path`` into ``schema``; any field equal to a token is NULL.

    Columns are matched by position to ``schema`` (the header row is skipped,
    not inferred from). A non-token value that does not fit a numeric column
    also becomes NULL rather than failing the job. Without a ``schema``, one
    extra pass infers it (``infer_schema``); declare it to skip that pass. Set
    ``multi_line`` only for files whose quoted fields hold line breaks: it
    makes each file one split.
    """
    if schema is None:
        schema = infer_schema(spark, path, missing_tokens, multi_line)
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = _reader(spark, multi_line).schema(as_text).csv(path)
    columns = []
    for field in schema.fields:
        cleaned = _cleaned(field.name, missing_tokens)
        if not isinstance(field.dataType, T.StringType):
            cleaned = cleaned.try_cast(field.dataType)
        columns.append(cleaned.alias(field.name))
    return raw.select(*columns)
