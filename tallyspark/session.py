"""Session helpers: where jobs may write, and a session builder for command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, CSV files or streaming state put them
    under this folder, because it is the one place every executor and the
    driver can reach. A machine-local temporary folder would break as soon as
    a task runs on another host or an executor is replaced.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder.

    Each call returns a path no earlier run used, so concurrent or repeated
    runs never overwrite each other and nothing has to be deleted first.
    """
    return f"{shared_dir(spark)}/tallyspark/{job}/{uuid.uuid4().hex}"


def build_session(
    master: str | None = None, app_name: str = "tallyspark", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from runtime sizes,
    which is what keeps the same code right for both small samples and large
    inputs. Streaming state goes to the RocksDB state store, on local disk
    rather than executor heap, since the streaming jobs keep one entry per
    location-day or per distinct ball. A stream must resume with the state
    store it started with. On a cluster, leave ``master`` unset and let
    spark-submit decide. ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for
    clusters that do not name one; it can only be set when the session is
    built, not on a running session.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_CONF, checkpoint_dir)
    return builder.getOrCreate()
