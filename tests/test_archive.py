"""Landed files packed into archive files, and the feed's closing statement. Lines and sizes are made up for the tests."""

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidewater.plans import archive, feed, statement
from tidewater.sources import snapshots

SCHEMA = "file_name string, modified_at timestamp, line_no int, line string"


def landed(spark, sizes):
    files = spark.createDataFrame(list(sizes.items()), "file_name string, n int")
    lines = files.select("file_name", F.explode(F.sequence(F.lit(1), "n")).alias("line_no"))
    return lines.select("file_name", F.lit("2030-01-01").cast("timestamp").alias("modified_at"), "line_no", F.concat(F.lit(" "), "line_no", F.lit("\r")).alias("line"))


def packed(spark, out):
    """Files of each archive file, after a check that no line is missing or twice."""
    rows = archive.archived_lines(spark, out).groupBy("archive", "file_name").agg(F.count("*").alias("n"), F.countDistinct("line_no").alias("d"), F.max("line_no").alias("last")).collect()
    assert all(r.n == r.d == r.last for r in rows) and len({r.file_name for r in rows}) == len(rows)
    found = {}
    for r in rows:
        found.setdefault(r.archive, {})[r.file_name] = r.n
    return found


def check_sizes(found, full):
    sizes = {a: sum(files.values()) for a, files in found.items()}
    assert sum(n < full for n in sizes.values()) <= 1
    assert all(n <= 2 * full or len(found[a]) == 1 for a, n in sizes.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 250)))
def test_only_the_last_bin_stays_below_full(sizes):
    bins = pd.Series(sizes, dtype="int64").groupby(archive.fill(pd.Series(sizes, dtype="int64"), 100)).agg(["sum", "count"])
    assert (bins["sum"] < 100).sum() <= 1 and ((bins["sum"] < 200) | (bins["count"] == 1)).all()


def test_archive_grows_without_packing_full_files_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive.assign, "__defaults__", (2,))  # several groups of files at this size
    out, full = str(tmp_path / "archive"), 100
    first = {f"f{i}": 7 + i % 30 for i in range(60)} | {"large": 450}
    archive.archive(landed(spark, first), out, full)
    before = packed(spark, out)
    check_sizes(before, full)
    assert {f: n for files in before.values() for f, n in files.items()} == first

    version = snapshots.current(spark, out)
    archive.archive(landed(spark, first), out, full)
    assert snapshots.current(spark, out) == version

    later = {f"g{i}": 33 for i in range(10)}
    archive.archive(landed(spark, later), out, full)  # files archived earlier are gone from the folder
    after = packed(spark, out)
    check_sizes(after, full)
    assert {f: n for files in after.values() for f, n in files.items()} == first | later
    assert all(after[a] == files for a, files in before.items() if sum(files.values()) >= full)


def test_a_failed_run_leaves_the_archive_readable(spark, tmp_path):
    out = str(tmp_path / "archive")
    archive.archive(landed(spark, {"a": 5}), out, 100)
    broken = landed(spark, {"b": 5}).withColumn("line", F.when(F.col("line_no") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="made to fail"):
        archive.archive(broken, out, 100)
    assert [list(files) for files in packed(spark, out).values()] == [["a"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_holds_the_feed_as_it_landed(spark, data_dir, tmp_path, folder):
    lines = feed.feed_table(spark, f"{data_dir}/{folder}")
    archive.archive(lines, str(tmp_path), 10_000)
    check_sizes(packed(spark, str(tmp_path)), 10_000)
    assert_same(archive.archived_lines(spark, str(tmp_path)).drop("archive"), duck(f"{data_dir}/{folder}"), "SELECT DISTINCT file_name, modified_at, line_no, line FROM feed_lines")


def test_statement_leaves_out_resends_and_accounts_for_all_lines(spark, tmp_path, monkeypatch):
    files = {"a": ["k,SMALL,1", "k,SMALL,1", "bad"], "b": ["k,SMALL,1", "k,SMALL,1", "bad"], "c": ["k,SMALL,2", ",HUGE,-5,"]}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows * 2, "file_name string, line_no int, line string").withColumn("modified_at", F.lit("2030-01-01").cast("timestamp"))
    out = str(tmp_path / "statement")
    version = statement.close_feed(lines, out)
    read = lambda part: sorted(tuple(r) for r in spark.read.parquet(f"{version}/{part}").collect())
    assert read("statement") == [("", "HUGE", 1, -5), ("k", "SMALL", 3, 4)]
    assert read("resends") == [("b", "a", 3)]
    assert read("quarantine") == [("a", 3, "bad", "arity")]

    monkeypatch.setattr(statement.ops, "rejected", lambda lines: statement.ops.parsed(lines).where("false"))  # loses a line
    with pytest.raises(statement.LinesUnaccounted):
        statement.close_feed(lines, out)
    assert snapshots.current(spark, out) == version
