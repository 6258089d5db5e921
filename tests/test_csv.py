"""The CSV reader: declared schema, quoting, and every missing-value token mapped to NULL."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tallyspark.sources.csv import MISSING_TOKENS, infer_schema, read_csv

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("runs", T.LongType()),
])


def _write(folder: str, text: str) -> str:
    path = os.path.join(folder, "input.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_tokens_quotes_and_spaces(spark, scratch):
    # Made-up rows: quoted commas, doubled quotes, accents, padded text, tokens in every column type.
    text = (
        "id,name,score,runs\n"
        '1,"Smith, J",1.5,10\n'
        '2,"The ""Wall""",NA,NA\n'
        "3, Padded ,NaN,12x\n"
        "4,Ünïcode,,7\n"
        "5,N/A,-1.#IND,#N/A\n"
        "6,NAN,2,-3\n"
    )
    got = {r["id"]: tuple(r) for r in read_csv(spark, _write(scratch, text), SCHEMA).collect()}
    assert got[1] == (1, "Smith, J", 1.5, 10)
    assert got[2] == (2, 'The "Wall"', None, None)
    assert got[3] == (3, " Padded ", None, None)
    assert got[4] == (4, "Ünïcode", None, 7)
    assert got[5] == (5, None, None, None)
    assert got[6] == (6, "NAN", 2.0, -3)


def test_every_token_is_missing_in_a_text_column(spark, scratch):
    lines = ["id,name,score,runs"] + [f'{i},"{t}",1,1' for i, t in enumerate(MISSING_TOKENS)] + ["99,kept,1,1"]
    df = read_csv(spark, _write(scratch, "\n".join(lines) + "\n"), SCHEMA)
    names = {r["id"]: r["name"] for r in df.collect()}
    assert all(names[i] is None for i in range(len(MISSING_TOKENS)))
    assert names[99] == "kept"


def test_declared_types_and_names(spark, scratch):
    df = read_csv(spark, _write(scratch, "a,b,c,d\n1,x,2.5,3\n"), SCHEMA)
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("score", "double"), ("runs", "bigint")]
    assert [tuple(r) for r in df.collect()] == [(1, "x", 2.5, 3)]


def test_inferred_types_ignore_missing_value_tokens(spark, scratch):
    # Made-up rows: a stray NA in an integer column, a decimal column, text, and an all-missing column.
    text = (
        "id,score,name,note\n"
        "1,1.5,x,NA\n"
        "NA,2,y,\n"
        "3,NaN,12,N/A\n"
    )
    path = _write(scratch, text)
    schema = infer_schema(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in schema.fields] == [
        ("id", "bigint"), ("score", "double"), ("name", "string"), ("note", "string")]
    got = sorted((tuple(r) for r in read_csv(spark, path).collect()), key=str)
    assert got == [(1, 1.5, "x", None), (3, None, "12", None), (None, 2.0, "y", None)]
