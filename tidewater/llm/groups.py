"""Linking similar items: blocks compared tile by tile, and the groups that the links form.

A block may hold any number of items. It is cut into tiles of bounded size, and every pair of tiles is one
unit of work; a unit returns a spanning forest of its links, so its output grows with the items and not with
their pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import partitions, stored


def tile_pairs(items: DataFrame, block: list[str], item: str, columns: list[str], tile_size: int) -> DataFrame:
    """Pairs of tiles of the same block: tile_a <= tile_b, with ``columns`` as arrays a_<name> and b_<name>. A tile's pair
    with itself has null on the side of b; blocks of a single item have none.

    ``item`` identifies an item within its block; a tile holds about ``tile_size`` items. The pairs of a large block
    are dealt out one by one, so they occupy as many tasks as there are.
    """
    sizes = items.groupBy(*block).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(*block, F.ceil(F.col("n") / tile_size).cast("int").alias("tiles"))
    tiles = items.join(sizes, block).withColumn("tile", F.pmod(F.xxhash64(item), F.col("tiles")).cast("int"))
    tiles = stored(tiles.groupBy(*block, "tiles", "tile").agg(*[F.collect_list(c).alias(c) for c in columns]), "tiles")
    none = [F.lit(None).cast(tiles.schema[c].dataType).alias(f"b_{c}") for c in columns]
    whole = tiles.where("tiles = 1").select(*block, F.col("tile").alias("tile_a"), F.col("tile").alias("tile_b"), *[F.col(c).alias(f"a_{c}") for c in columns], *none)
    met = tiles.where("tiles > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    met = met.withColumns({"tile_a": F.least("tile", "other"), "tile_b": F.greatest("tile", "other")})
    # A stated number of partitions isn't reduced for few bytes, which here are much work.
    met = met.repartition(partitions(items), *block, "tile_a", "tile_b")
    first = F.col("tile") <= F.col("other")
    side = lambda s, own: [F.first(F.when(own, F.col(c)), ignorenulls=True).alias(f"{s}_{c}") for c in columns]
    split = met.groupBy(*block, "tile_a", "tile_b").agg(*side("a", first), *side("b", ~first))
    # A tile that no item fell into leaves its pairs without a side.
    split = split.where(F.col(f"a_{columns[0]}").isNotNull() & ((F.col("tile_a") == F.col("tile_b")) | F.col(f"b_{columns[0]}").isNotNull()))
    return whole.unionByName(split)


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n - 1 linked by left[i] - right[i]: the smallest item of each one's group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that ``links`` (a, b) name.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller neighbours. Each pass is written to the shared folder.
    """
    smaller, larger = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = stored(links.where("a != b").select(smaller, larger).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a != b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("m").alias("a")).where("a != b")
        edges = stored(small.select("a", "b").distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
