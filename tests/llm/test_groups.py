"""Tiles of blocks: every pair of items meets once, and the pairs of one large block spread over the tasks."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.llm.groups import tile_pairs


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_all_pairs_of_a_block_meet_once_in_many_tasks(spark, without_broadcasts):
    items = spark.range(300).select(F.when(F.col("id") < 280, "large").when(F.col("id") < 299, "small").otherwise("single").alias("block"), "id", (F.col("id") * 2).alias("twice"))
    rows = tile_pairs(items, ["block"], "id", ["id", "twice"], 20).withColumn("task", F.spark_partition_id()).collect()
    met = []
    for r in rows:
        assert list(r.a_twice) == [2 * i for i in r.a_id]
        met += combinations(r.a_id, 2) if r.b_id is None else [(i, j) for i in r.a_id for j in r.b_id]
    want = [*combinations(range(280), 2), *combinations(range(280, 299), 2)]
    assert sorted(tuple(sorted(p)) for p in met) == want
    assert len({r.task for r in rows if r.block == "large"}) > 1
