"""Where streams keep what they remember between micro-batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All stores of an executor share one limit, by default 500 MB; without it, each has buffers of its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting a store's rows would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def state_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose streams keep their state on local disk, in RocksDB.

    Spark's own default keeps it on the executors' heap, which a state with one entry per ball or report soon fills.
    ``spark`` itself is left as it is. A stream that began with another store resumes with that one.
    """
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **STATE_OPTIONS}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
