"""Storing a step's result, so that later steps read it instead of computing it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of ``job`` under the shared folder, and read back.

    A loop that stores each round keeps its plan short, and a lost executor repeats only its own tasks.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
