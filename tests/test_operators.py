"""Operators on small tables built in the tests."""

from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import user
from tidewater.operators import keyed, nested, records, sequences, ticks
from tidewater.sources.tables import SchemaMismatch, read_declared

PAIRS = [("ash", 4), ("birch", 7), ("ash", -2), ("cedar", 10), ("birch", 7), ("ash", 6), ("cedar", 3), ("birch", 1), ("dill", 12)]


def pairs_df(spark):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(PAIRS)], "ord long, key string, value int")


def test_pairs_fixture(spark):
    s = {r["key"]: r for r in keyed.key_summary(pairs_df(spark), "key", "value", "ord").collect()}
    keys = ["ash", "birch", "cedar", "dill"]
    assert [s[k]["last_value"] for k in keys] == [6, 1, 3, 12]
    assert [s[k]["min_value"] for k in keys] == [-2, 1, 3, 12]
    assert [s[k]["value_product"] for k in keys] == [-48, 49, 30, 12]
    assert [(s[k]["total"], s[k]["n"]) for k in keys] == [(8, 3), (15, 3), (13, 2), (12, 1)]
    assert s["ash"]["average"] == pytest.approx(8 / 3)


def test_map_pairs_equals_key_average(spark):
    a = {r["key"]: r["average"] for r in keyed.key_average(pairs_df(spark), "key", "value").collect()}
    b = {r["key"]: r["average"] for r in keyed.map_pairs_average(pairs_df(spark), "key", "value").collect()}
    assert a == b


def test_exact_product_edges(spark):
    rows = [
        ("over", 2**31 - 1), ("over", 2**31 - 1), ("over", 3),
        ("zero", 2**31 - 1), ("zero", 2**31 - 1), ("zero", 2**31 - 1), ("zero", 0),
        ("edge", -(2**31)), ("edge", 4), ("edge", 2**30),
        ("ones", -1), ("ones", 1), ("ones", -1), ("ones", -1),
        ("nulls", None), (None, 6), (None, 7),
    ]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "ord long, key string, value int")
    got = {r["key"]: r["value"] for r in keyed.key_product(df, "key", "value").collect()}
    exact = {}
    for k, v in rows:
        if v is None:
            exact.setdefault(k, None)
            continue
        exact[k] = v if exact.get(k) is None else exact[k] * v
    for k, p in exact.items():
        want = p if p is not None and -(2**63) <= p < 2**63 else None
        assert got[k] == want, k
    # -2^31 * 4 * 2^30 = -2^63 is the one in-range product whose magnitude is 2^63.
    assert got["edge"] == -(2**63)


def test_many_factors_overflow(spark):
    df = spark.createDataFrame([(i, "k", 2) for i in range(64)], "ord long, key string, value int")
    assert keyed.key_product(df, "key", "value").first()["value"] is None
    df63 = spark.createDataFrame([(i, "k", 2) for i in range(62)] + [(99, "k", -2)], "ord long, key string, value int")
    assert keyed.key_product(df63, "key", "value").first()["value"] == -(2**63)


def test_slices_of_ten(spark):
    df = spark.createDataFrame([(o * 7 + 3, o + 1) for o in range(10)], "ord long, value int")
    sizes = {r["slice"]: r["n_rows"] for r in sequences.slice_sizes(df, "ord", 4).collect()}
    assert sizes == {0: 2, 1: 3, 2: 2, 3: 3}
    rep = {r["slice"]: r["joined"] for r in sequences.slice_report(df, "ord", "value", 4, bounds=[8.0, 40.0]).collect()}
    assert rep == {0: "1 2 ", 1: "3 4 5 ", 2: "6 7 ", 3: "8 9 10 "}


def test_slices_keep_empty_slices(spark):
    df = spark.createDataFrame([(5, 1)], "ord long, value int")
    rep = sorted((r["slice"], r["n_rows"], r["joined"]) for r in sequences.slice_report(df, "ord", "value", 4).collect())
    assert rep == [(0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 1, "1 ")]


def test_positions_are_dense_across_ranges(spark):
    import random

    ords = random.Random(7).sample(range(-5000, 100000), 3000) + [2**62 + 1, -(2**62), 2**53 + 1, 2**53 + 2]
    df = spark.createDataFrame([(o,) for o in ords], "ord long")
    got = {r["ord"]: r["pos"] for r in sequences.with_positions(df, "ord", sequences.range_bounds(df, "ord", 100)).collect()}
    assert got == {o: i for i, o in enumerate(sorted(ords))}


@dataclass
class Word:
    english: str
    french: str
    i: int


def test_record_schema_and_strict_conform(spark):
    schema = records.record_schema(Word)
    assert [f.name for f in schema.fields] == ["english", "french", "i"]
    df = spark.createDataFrame([(1, "one", "un")], "i int, english string, french string")
    assert records.conform(df, schema).columns == ["english", "french", "i"]
    with pytest.raises(records.RetypeError):
        records.conform(df.drop("french"), schema)
    with pytest.raises(records.RetypeError):
        records.conform(df.withColumn("i", F.col("i").cast("double")), schema)
    widened = records.conform(df.withColumn("i", F.col("i").cast("short")), schema)
    assert widened.schema["i"].dataType == T.IntegerType()


def test_declared_schema_refuses_other_types(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(path)
    assert read_declared(spark, path, "id int, name string").count() == 1
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, "id bigint, name string")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, "id int, name string, extra string")


NESTED = "id int, path array<struct<x:double,y:double>>, marks map<string,struct<x:double,y:double>>"


def test_a_missing_element_reads_as_null(spark):
    """The array is null, empty, too short, holds a null element, or an element with a null field."""
    paths = [None, [], [(1.0, 1.0)], [(1.0, 1.0), None], [(1.0, 1.0), (None, 4.0)], [(1.0, 1.0), (6.0, None)]]
    df = spark.createDataFrame([(i, path, None) for i, path in enumerate(paths)], NESTED)
    second = nested.element("path", 1)
    got = df.select("id", second.getField("x").alias("x"), second.getField("y").alias("y")).orderBy("id").collect()
    assert [(r.x, r.y) for r in got] == [(None, None)] * 4 + [(None, 4.0), (6.0, None)]
    assert [r.id for r in df.where(second.getField("y") > 0).collect()] == [4]
    assert sorted((r.id, r.idx) for r in nested.flatten_array(df, "id", "path").collect()) == [(2, 0), (3, 0), (3, 1), (4, 0), (4, 1), (5, 0), (5, 1)]


def test_a_missing_label_reads_as_null(spark):
    """The map is null, empty, has the label in another case only, or under it a null value."""
    marks = [None, {}, {"HOME": (2.0, 2.0)}, {"home": None}, {"away": (5.0, 5.0), "home": (3.0, None)}]
    df = spark.createDataFrame([(i, None, m) for i, m in enumerate(marks)], NESTED)
    got = df.select("id", nested.lookup("marks", "home").getField("x").alias("x")).orderBy("id").collect()
    assert [r.x for r in got] == [None, None, None, None, 3.0]
    assert sorted((r.id, r.label) for r in nested.flatten_map(df, "id", "marks").collect()) == [(2, "HOME"), (3, "home"), (4, "away"), (4, "home")]


def test_window_ends(spark):
    df = spark.range(8).select(F.col("id").cast("int").alias("tick"))
    got = {r["tick"]: r["e"] for r in df.select("tick", ticks.window_ends("tick", 5, 2, 7).alias("e")).collect()}
    assert got[0] == [1, 3] and got[3] == [3, 5, 7] and got[7] == [7]
    past = spark.createDataFrame([(9,)], "tick int").select(ticks.window_ends("tick", 5, 2, 7).alias("e"))
    assert past.first()["e"] == []


def test_user_functions_equal_column_forms(spark):
    df = pairs_df(spark).union(spark.createDataFrame([(99, "9", None), (100, None, 4)], "ord long, key string, value int"))
    mapped = {r["ord"]: r["m"] for r in user.map_values(df, "value", lambda v: v / 10, "double", "m").collect()}
    assert mapped == {r["ord"]: (None if r["value"] is None else r["value"] / 10) for r in df.collect()}
    kept = sorted(r["value"] for r in user.filter_values(df, "value", lambda v: v > 2).collect())
    assert kept == sorted(r["value"] for r in df.where("value > 2").collect())
    reduced = {r["key"]: r["value"] for r in user.reduce_by_key(df, "key", "value", min, "int").collect()}
    assert reduced == {r["key"]: r["value"] for r in keyed.key_min(df, "key", "value").collect()}
    combined = user.combine_by_key(df, "key", "value", lambda v: (v, 1), lambda c, v: (c[0] + v, c[1] + 1), lambda a, b: (a[0] + b[0], a[1] + b[1]), "total bigint, n bigint")
    got = {r["key"]: (r["total"], r["n"]) for r in combined.collect()}
    want = {r["key"]: (r["total"], r["n"] if r["n"] else None) for r in keyed.key_sum_count(df, "key", "value").collect()}
    assert got == want


def test_user_combiners_keep_large_integers(spark):
    df = spark.createDataFrame([("big", 2**53), ("big", 1), ("none", None), ("big", None)], "key string, value long")
    total = user.reduce_by_key(df, "key", "value", lambda a, b: a + b, "bigint")
    assert {r["key"]: r["value"] for r in total.collect()} == {"big": 2**53 + 1, "none": None}


def test_nesting_round_trips(spark):
    point = "struct<x:double,y:double>"
    routes = spark.createDataFrame(
        [(1, [(0.0, 0.0), (2.0, 4.0), (1.0, -1.0)]), (2, [(5.0, None)]), (3, [])], f"route_id long, points array<{point}>"
    )
    flat = nested.flatten_array(routes, "route_id", "points")
    back = {r["route_id"]: [tuple(p) for p in r["points"]] for r in nested.nest_array(flat, "route_id", "idx", ["x", "y"]).collect()}
    # an empty array has no rows to rebuild from
    assert back == {1: [(0.0, 0.0), (2.0, 4.0), (1.0, -1.0)], 2: [(5.0, None)]}
    sets = spark.createDataFrame([(1, {"p1": (1.0, 2.0), "P2": (3.0, 4.0)}), (2, {"p1 ": (0.0, 0.0)})], f"set_id long, points map<string,{point}>")
    entries = nested.flatten_map(sets, "set_id", "points")
    rebuilt = {r["set_id"]: {k: tuple(v) for k, v in r["points"].items()} for r in nested.nest_map(entries, "set_id", "label", ["x", "y"]).collect()}
    assert rebuilt == {1: {"p1": (1.0, 2.0), "P2": (3.0, 4.0)}, 2: {"p1 ": (0.0, 0.0)}}


def test_ranges_hold_equal_numbers_of_rows_however_orders_are_spread(spark):
    """A thousand rows far apart, a burst of a hundredth of the rows close together, and an outlier."""
    orders = [i * 1_000_000_007 for i in range(1000)] + [5_000_000_000 + i for i in range(1, 11)] + [2**62]
    df = spark.createDataFrame([(o,) for o in orders], "ord long")
    bounds = sequences.range_bounds(df, "ord", 5)
    sizes = [r["count"] for r in sequences.with_range(df, "ord", bounds).groupBy("__range").count().collect()]
    assert sum(sizes) == len(orders) and max(sizes) <= 10 and len(sizes) <= 210
    got = {r["ord"]: r["pos"] for r in sequences.with_positions(df, "ord", bounds).collect()}
    assert got == {o: i for i, o in enumerate(sorted(orders))}
    assert sequences.range_bounds(df.where("ord < 0"), "ord") == []


def test_a_busy_key_counts_its_values_before_the_exchange(spark):
    df = spark.range(100_000).selectExpr("id AS ord", "'busy' AS key", "CAST(id % 3 + 1 AS INT) AS value")
    counts = keyed.value_counts(df, "key", "value", "ord")
    assert sorted(tuple(r) for r in counts.collect()) == [("busy", 1, 33334, 99999), ("busy", 2, 33333, 99997), ("busy", 3, 33333, 99998)]
    row = keyed.key_summary(df, "key", "value", "ord").first()
    assert (row.last_value, row.value_product, row.total, row.n) == (1, None, 199_999, 100_000)


def test_user_maps_and_filters_keep_large_integers(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big,), (None,)], "value long").coalesce(1)
    assert {r["m"] for r in user.map_values(df, "value", lambda v: v + 1, "bigint", "m").collect()} == {big + 1, None}
    assert [r["value"] for r in user.filter_values(df, "value", lambda v: v == big).collect()] == [big]


def test_vectorized_user_functions(spark):
    df = pairs_df(spark).union(spark.createDataFrame([(99, "9", None)], "ord long, key string, value int"))
    per_value = {r["ord"]: r["m"] for r in user.map_values(df, "value", lambda v: v / 10, "double", "m").collect()}
    whole = {r["ord"]: r["m"] for r in user.map_values(df, "value", lambda s: s / 10, "double", "m", vectorized=True).collect()}
    assert whole == per_value
    kept = sorted(r["value"] for r in user.filter_values(df, "value", lambda s: s > 2, vectorized=True).collect())
    assert kept == sorted(r["value"] for r in df.where("value > 2").collect())


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    import os

    from tidewater.plans import feed, pairs

    folder = os.path.join(data_dir, "sf0.001")
    jobs = [pairs.sequence_slices, pairs.pair_key_summary, feed.feed_key_window_counts]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "ord long, key string, value int")
    report = sorted((r["slice"], r["n_rows"], r["joined"]) for r in sequences.slice_report(empty, "ord", "value", 4).collect())
    assert report == [(0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 0, "")]
    assert keyed.key_summary(empty, "key", "value", "ord").count() == 0
    assert keyed.key_maps(empty, "key", "value", F.substring("key", -1, 1)).count() == 0
