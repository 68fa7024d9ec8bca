"""Rows of large tables are dealt out by their number, and repeats are looked for after that alone."""

from pyspark.sql import functions as F

from tests.test_plan_shape import plan_of
from tidewater.operators import feed as ops
from tidewater.operators.spread import PARTITION_ROWS, dealt
from tidewater.plans import feed as plans


def test_partitions_follow_the_number_of_rows(spark):
    rows = spark.range(1000).withColumn("part", F.col("id") % 100)
    assert dealt(rows, 40 * PARTITION_ROWS, "part").rdd.getNumPartitions() == 40
    spread = dealt(rows, 40 * PARTITION_ROWS, "part").withColumn("task", F.spark_partition_id())
    assert spread.groupBy("part").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


def test_partitions_of_well_compressed_rows_are_not_joined(spark):
    parts = spark.sparkContext.defaultParallelism + 2
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(4 * parts))
    try:
        assert dealt(spark.range(1000), parts * PARTITION_ROWS, "id").rdd.getNumPartitions() == parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeats_are_removed_after_the_lines_are_dealt_out(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, None)], "file_name string, line_no int, line string")
    once = ops.distinct_lines(lines, rows=40 * PARTITION_ROWS)
    tree = plan_of(once).split("\n\n")[0]
    assert "HashAggregate" in tree and "HashAggregate" not in tree[tree.index("Exchange") :]
    assert once.count() == 3 and once.rdd.getNumPartitions() == 40


def test_text_of_files_is_exchanged_once(spark):
    lines = spark.createDataFrame([("a", None, 1, "x"), ("b", None, 1, "x")], "file_name string, modified_at timestamp, line_no int, line string")
    tree = plan_of(plans.file_contents(lines)).split("\n\n")[0]
    assert tree.count("Exchange") == 2  # by ranges of a file, then the ranges' digests by file
