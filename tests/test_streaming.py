"""The two streaming jobs: fed in several batches, stopped and resumed, they end in the batch result."""

from __future__ import annotations

import contextlib
import io
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyspark import jobs
from tallyspark.plans import epidemic
from tallyspark.sources.tables import read_table
from tallyspark.streaming import (
    read_latest_reports,
    start_latest_reports,
)


def _split_in_file_order(table_path: str, out_dir: str, parts: int) -> list[str]:
    """Cut a Parquet file into ``parts`` files that keep the rows' file order; returns their paths."""
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _run(start, spark, source, work, **kw):
    query = start(spark, source, f"{work}/kept", f"{work}/checkpoint", files_per_batch=1, available_now=True, **kw)
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_latest_reports_stream_resumes_to_the_batch_result(spark, data_root, scratch, sample):
    staged, source, work = f"{scratch}/staged", f"{scratch}/source", f"{scratch}/work"
    os.makedirs(staged)
    os.makedirs(source)
    parts = _split_in_file_order(f"{data_root}/{sample}/daily_cases.parquet", staged, 4)

    for p in parts[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    _run(start_latest_reports, spark, source, work)
    halfway = read_latest_reports(spark, f"{work}/kept")
    assert halfway.count() > 0

    for p in parts[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    _run(start_latest_reports, spark, source, work)
    got = read_latest_reports(spark, f"{work}/kept")
    want = epidemic.latest_reports(read_table(spark, f"{data_root}/{sample}", "daily_cases"))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)

    # A restart with nothing new changes nothing.
    _run(start_latest_reports, spark, source, work)
    assert _rows(read_latest_reports(spark, f"{work}/kept")) == _rows(want)


@pytest.mark.parametrize("table, job", [("daily_cases", jobs.daily_cases_latest_stream), ("deliveries", jobs.innings_totals_stream)])
def test_stream_jobs_read_a_table_stored_as_a_folder(spark, data_root, scratch, table, job):
    folder = f"{scratch}/tables/{table}.parquet"
    os.makedirs(folder)
    _split_in_file_order(f"{data_root}/odd/{table}.parquet", folder, 3)
    batch = {"daily_cases": jobs.daily_cases_latest, "deliveries": jobs.innings_totals}[table]
    want = batch(spark, f"{scratch}/tables")
    assert _rows(job(spark, f"{scratch}/tables").select(*want.columns)) == _rows(want)


@pytest.mark.parametrize("start, table", [(start_latest_reports, "daily_cases")])
def test_streams_keep_their_state_off_the_heap_whatever_the_session(spark, data_root, scratch, start, table):
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    os.makedirs(f"{scratch}/source")
    os.link(_split_in_file_order(f"{data_root}/odd/{table}.parquet", scratch, 1)[0], f"{scratch}/source/part.parquet")
    _run(start, spark, f"{scratch}/source", f"{scratch}/work")
    with open(f"{scratch}/work/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(store) == before
