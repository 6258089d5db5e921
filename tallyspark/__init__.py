"""tallyspark: exploratory analytics over large tables, written as Spark DataFrame plans.

The library has four layers:

* ``functions``  - column expressions with explicit NULL, cast and date rules.
* ``operators``  - reusable DataFrame -> DataFrame building blocks (profiles,
  frequency tables, modes, running totals, de-duplication, typed conversion).
* ``plans``      - the analyses themselves, over daily epidemic reports and
  cricket match / ball-by-ball tables, each next to the DuckDB SQL that states
  the same result.
* ``streaming``  - incremental versions of two jobs on Structured Streaming.

``tallyspark.jobs`` exposes every analysis as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
