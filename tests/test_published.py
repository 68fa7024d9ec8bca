"""Folders replaced as a whole, and rows handed to a user's function with each taking effect once.

Rows are made up for the tests.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from tidewater.sources import snapshots
from tidewater.sources.row_callback import CallbackWriter, call_for_each


def test_a_failed_publication_leaves_the_old_one(spark, tmp_path):
    folder = str(tmp_path / "report")
    with pytest.raises(snapshots.NothingPublished):
        snapshots.current(spark, folder)
    snapshots.publish(spark, folder, spark.range(3).write.parquet)

    def half(path):
        spark.range(9).write.parquet(path)
        raise OSError("made to fail after its rows were written")

    with pytest.raises(OSError):
        snapshots.publish(spark, folder, half)
    assert spark.read.parquet(snapshots.current(spark, folder)).count() == 3
    for n in range(4, 15):
        snapshots.publish(spark, folder, lambda path, n=n: spark.createDataFrame([(n,)], "n int").coalesce(1).write.parquet(path) if n > 12 else os.makedirs(path))
    assert spark.read.parquet(snapshots.current(spark, folder)).collect() == [Row(n=14)]


def test_every_row_reaches_the_function_and_writes_what_it_likes(spark, tmp_path):
    def twice_if_even(row, write):
        for _ in range(0 if row.id % 3 == 0 else 2 - row.id % 2):
            write(f"{row.id}é")

    rows = spark.range(25_000)
    for _ in range(2):
        got = sorted(tuple(r) for r in call_for_each(rows, twice_if_even, "id", str(tmp_path / "out")).collect())
        assert got == [(i, f"{i}é") for i in range(25_000) if i % 3 for _ in range(2 - i % 2)]
    assert call_for_each(rows.limit(0), twice_if_even, "id", str(tmp_path / "none")).count() == 0


def test_a_task_that_runs_twice_leaves_its_rows_once(tmp_path):
    writer = CallbackWriter(StructType.fromDDL("ord long"), "ord", lambda row, write: write("x"), str(tmp_path / "out"))
    rows = [Row(ord=i) for i in range(5)]
    writer.write(iter(rows))  # its result was lost on the way
    writer.commit([writer.write(iter(rows)), writer.write(iter([])), None])
    assert pq.read_table(tmp_path / "out").to_pylist() == [{"ord": i, "printed": "x"} for i in range(5)]


def test_a_function_that_fails_leaves_the_result_before(spark, tmp_path):
    def refuse(row, write):
        write("never seen")
        raise ValueError("made to fail")

    folder = str(tmp_path / "out")
    call_for_each(spark.range(5), lambda row, write: write("good"), "id", folder)
    with pytest.raises(Exception, match="made to fail"):
        call_for_each(spark.range(5), refuse, "id", folder).count()
    assert {r.printed for r in spark.read.parquet(snapshots.current(spark, folder)).collect()} == {"good"}
