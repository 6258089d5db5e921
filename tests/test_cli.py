"""The command-line runner and the two table-shaping operators it does not cover."""

from __future__ import annotations

from tallyspark.__main__ import job_names, main
from tallyspark.operators import side_by_side, two_way_counts


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "runs_per_match" in listed and "main" not in listed


def test_run_writes_the_result(spark, data_root, scratch):
    out = f"{scratch}/result"
    assert main(["run", "match_count", f"{data_root}/odd", "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["n_matches"]
    assert written.first()[0] == spark.read.parquet(f"{data_root}/odd/matches.parquet").count()


def test_side_by_side_aligns_by_key(spark):
    a = spark.createDataFrame([(2010, 5), (2011, 7)], "season int, n int")
    b = spark.createDataFrame([(2011, 70), (2012, 80)], "season int, n int")
    got = sorted(tuple(r) for r in side_by_side(a, b, ["season"]).collect())
    assert got == [(2010, 5, None), (2011, 7, 70), (2012, None, 80)]


def test_two_way_counts_long_and_wide(spark):
    df = spark.createDataFrame(
        [(2010, "bat"), (2010, "bat"), (2010, "field"), (2011, "field"), (None, "bat"), (2011, None)],
        "season int, decision string",
    )
    assert [tuple(r) for r in two_way_counts(df, "season", "decision").collect()] == [
        (2010, "bat", 2), (2010, "field", 1), (2011, "field", 1)]
    wide = two_way_counts(df, "season", "decision", ["bat", "field"])
    assert wide.columns == ["season", "bat", "field"]
    assert [tuple(r) for r in wide.collect()] == [(2010, 2, 1), (2011, 0, 1)]


def test_each_run_gets_a_new_folder_under_the_shared_one(spark):
    from tallyspark.session import run_dir, shared_dir

    base = shared_dir(spark)
    first, second = run_dir(spark, "some_job"), run_dir(spark, "some_job")
    assert first != second
    assert first.startswith(f"{base}/tallyspark/some_job/") and second.startswith(f"{base}/tallyspark/some_job/")
