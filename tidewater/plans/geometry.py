"""Jobs over nested geometry: segments (two point structs), routes (arrays of points) and point sets
(maps from labels to points). Access is null-safe: a short array or an absent label gives null, never an
error, and labels are exact text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import nested
from tidewater.sources.tables import read_table


def segment_far_ends(spark: SparkSession, root: str, min_x: float = 7.0) -> DataFrame:
    """End points of segments that start right of ``min_x`` (x = 7 by default)."""
    seg = read_table(spark, root, "line_segments")
    return seg.where(nested.field("from", "x") > min_x).select(
        "seg_id", nested.field("to", "x").alias("to_x"), nested.field("to", "y").alias("to_y")
    )


SEGMENT_FAR_ENDS_SQL = 'SELECT seg_id, "to".x AS to_x, "to".y AS to_y FROM line_segments WHERE "from".x > 7'


def route_third_point_filter(spark: SparkSession, root: str, min_y: float = 7.0) -> DataFrame:
    """Routes whose third point lies above ``min_y`` (y = 7 by default), with their point counts; short routes drop out."""
    routes = read_table(spark, root, "routes")
    return routes.where(nested.element("points", 2).getField("y") > min_y).select(
        "route_id", "name", F.size("points").cast("int").alias("n_points")
    )


ROUTE_THIRD_POINT_FILTER_SQL = """
SELECT route_id, name, len(points)::INT AS n_points FROM routes
WHERE len(points) >= 3 AND points[3].y > 7
"""


def route_points_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per route point with its 0-based position."""
    return nested.flatten_array(read_table(spark, root, "routes", ["route_id", "points"]), "route_id", "points")


ROUTE_POINTS_FLAT_SQL = """
SELECT route_id, CAST(i - 1 AS INT) AS idx, points[i].x AS x, points[i].y AS y
FROM routes, range(1, len(points) + 1) r(i)
"""


def point_set_size_filter(spark: SparkSession, root: str) -> DataFrame:
    """Point sets with more than one labelled point: size and the point labelled exactly 'p1'."""
    sets = read_table(spark, root, "point_sets")
    p1 = nested.lookup("points", "p1")
    return sets.where(F.size("points") > 1).select(
        "set_id", "name", F.size("points").cast("int").alias("n_points"), p1.getField("x").alias("p1_x"), p1.getField("y").alias("p1_y")
    )


POINT_SET_SIZE_FILTER_SQL = """
SELECT set_id, name, cardinality(points)::INT AS n_points, points['p1'].x AS p1_x, points['p1'].y AS p1_y
FROM point_sets WHERE cardinality(points) > 1
"""


def point_set_lookup(spark: SparkSession, root: str) -> DataFrame:
    """x of the points labelled exactly 'p1' and 'p3' in every point set."""
    sets = read_table(spark, root, "point_sets", ["set_id", "points"])
    return sets.select(
        "set_id", nested.lookup("points", "p1").getField("x").alias("p1_x"), nested.lookup("points", "p3").getField("x").alias("p3_x")
    )


POINT_SET_LOOKUP_SQL = "SELECT set_id, points['p1'].x AS p1_x, points['p3'].x AS p3_x FROM point_sets"


def point_set_entries_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per labelled point, label as stored."""
    return nested.flatten_map(read_table(spark, root, "point_sets", ["set_id", "points"]), "set_id", "points")


POINT_SET_ENTRIES_FLAT_SQL = """
SELECT set_id, e.key AS label, e.value.x AS x, e.value.y AS y
FROM (SELECT set_id, unnest(map_entries(points)) AS e FROM point_sets)
"""
