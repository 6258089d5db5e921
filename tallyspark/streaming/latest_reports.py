"""Latest report per location and day, maintained as case reports stream in.

Reports may arrive weeks late and revisions arrive after the rows they
replace, so no watermark is set: any report, however late, can still win if
its ``reported_at`` is greatest. The state therefore holds one row per
(location, date) for the life of the query; on a cluster, run it with the
RocksDB state store provider so that state lives on local disk, not heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.tables import DAILY_CASES
from tallyspark.streaming.kept_table import batch_writer, read_kept, write_snapshot
from tallyspark.streaming.state import state_session

KEYS = ["location", "date"]
COLUMNS = DAILY_CASES.fieldNames()


def latest_reports_updates(reports: DataFrame) -> DataFrame:
    """Streaming aggregation: per (location, date), the report with the greatest ``reported_at``.

    Identical repeats leave the kept row as it is.
    """
    return (
        reports.groupBy(*KEYS)
        .agg(F.max_by(F.struct(*COLUMNS), "reported_at").alias("_report"))
        .select("_report.*")
    )


def start_latest_reports(
    spark: SparkSession,
    source_dir: str,
    kept_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the stream from Parquet files in ``source_dir``.

    Files are taken in arrival order; ``files_per_batch`` caps a micro-batch.
    With ``available_now`` the query processes what is there and stops.
    """
    reader = state_session(spark).readStream.schema(DAILY_CASES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        latest_reports_updates(reader.parquet(source_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(kept_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_reports(spark: SparkSession, kept_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The kept table: one row per (location, date), all report columns."""
    return read_kept(spark, kept_dir, KEYS, COLUMNS, snapshot_dir)


def snapshot_latest_reports(
    spark: SparkSession, kept_dir: str, snapshot_dir: str, previous_snapshot_dir: str | None = None
) -> None:
    """Store the current kept table in the new folder ``snapshot_dir`` (see ``write_snapshot``)."""
    write_snapshot(spark, kept_dir, snapshot_dir, KEYS, COLUMNS, previous_snapshot_dir)
