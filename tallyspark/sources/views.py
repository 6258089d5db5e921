"""Named views: store a query under a name and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_view(df: DataFrame, name: str) -> None:
    """Store ``df`` as session view ``name``, replacing any view of that name.

    A temp view may name any DataFrame, including other temp views. Reading it
    back inlines the definition, so Catalyst still pushes filters and prunes
    columns through it.
    """
    df.createOrReplaceTempView(name)


def store_catalog_view(spark: SparkSession, name: str, query_sql: str) -> None:
    """Store ``query_sql`` as a persistent catalog view that outlives the session.

    A catalog view may only read catalog tables and views, never temp views.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query_sql}")


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read view ``name`` back as a DataFrame."""
    return spark.table(name)
