"""Near-duplicate embedding vectors of the same label by exact cosine similarity.

Vectors are compared tile by tile with products of 8-bit integers. Each vector's quantisation error is known,
which bounds how far a product can be from the true cosine: pairs surely below or above the threshold are
settled by the bound, and only those in between are computed again in double precision. Equal vectors are
compared once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.groups import components, forest, tile_pairs
from tidewater.llm.shared import stored
from tidewater.sources.tables import read_table


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each vector scaled to length one: its int8 values, their step, length after rounding, and error length."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    values = np.rint(unit / step).astype(np.int8)
    rounded = values * step
    return values, step[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float, rows: int = 256, chunk: int = 65536) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs with cosine(a[i], b[j]) >= threshold."""
    (qa, sa, na, ea), (qb, sb, nb, eb) = quantise(a), quantise(b)
    kind = np.float32 if a.shape[1] <= 1000 else np.float64  # holds sums of products of int8 exactly
    ua, ub = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
    wide = qb.astype(kind).T
    left, right = [], []
    for at in range(0, len(a), rows):
        part = slice(at, at + rows)
        estimate = (qa[part].astype(kind) @ wide) * sa[part, None] * sb[None]
        bound = ea[part, None] * nb[None] + na[part, None] * eb[None] + ea[part, None] * eb[None] + 1e-6
        i, j = np.nonzero(estimate + bound >= threshold)
        close = (estimate - bound)[i, j] >= threshold
        unsure = np.flatnonzero(~close)
        for k in range(0, len(unsure), chunk):
            some = unsure[k : k + chunk]
            close[some] = np.einsum("ij,ij->i", ua[at + i[some]], ub[j[some]]) >= threshold
        left.append(at + i[close])
        right.append(j[close])
    return np.concatenate(left), np.concatenate(right)


def _distinct(vectors: DataFrame) -> DataFrame:
    """vec_id, node (a digest of label and vector; null for vectors that link with nothing), label, size, vector."""

    def read(batches):
        for batch in batches:
            rows = []
            for label, vector in zip(batch["label"], batch["embedding"]):
                values = None if vector is None or pd.isna(label) else np.asarray(vector, np.float64)
                # Sums of squares beyond the range of doubles would spoil the norm.
                if values is None or not len(values) or not np.isfinite(values).all() or not 0 < np.square(values).sum() < np.inf:
                    rows.append((None, None, None))
                else:
                    raw = (values + 0.0).astype("<f8").tobytes()
                    rows.append((hashlib.blake2b(f"{label}:".encode() + raw, digest_size=16).hexdigest(), len(values), raw))
            frame = pd.DataFrame(rows, columns=["node", "size", "vector"])
            yield frame.assign(vec_id=batch["vec_id"].astype("Int64"), label=batch["label"].astype("string"), size=frame["size"].astype("Int32"))

    source = vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    return source.mapInPandas(read, "vec_id long, node string, label string, size int, vector binary")


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tile_size: int = 2048) -> DataFrame:
    """vec_id, n_links, component_id (the smallest vec_id reachable by links) and kept (it is that vector).

    Needs vec_id, embedding and label. Vectors link when their labels are equal and their cosine reaches
    ``threshold``. A vector with a null label, or that is null, empty, zero or not finite, links with nothing,
    and so do vectors of different sizes. Rows that repeat a vector count as vectors of their own. A null
    vec_id takes part but never names a component that has another. An empty table gives no rows.
    """
    rows = stored(_distinct(vectors), "vectors")
    classes = rows.where("node IS NOT NULL").groupBy("node", "label", "size").agg(F.count("*").alias("n"), F.min("vec_id").alias("first"), F.first("vector").alias("vector"))
    classes = stored(classes, "vector_classes")

    def compare(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                nodes, counts = np.asarray(row["a_node"], object), np.asarray(row["a_n"], np.int64)
                a = np.stack([np.frombuffer(v, "<f8") for v in row["a_vector"]])
                if row["b_node"] is None:
                    i, j = similar_pairs(a, a, threshold)
                    i, j = i[i < j], j[i < j]
                else:
                    b = np.stack([np.frombuffer(v, "<f8") for v in row["b_vector"]])
                    i, j = similar_pairs(a, b, threshold)
                    j = j + len(a)
                    nodes, counts = np.append(nodes, row["b_node"]), np.append(counts, row["b_n"])
                linked = np.bincount(i, counts[j], len(nodes)) + np.bincount(j, counts[i], len(nodes))
                at = np.flatnonzero(linked)
                yield pd.DataFrame({"node": nodes[at], "links": linked[at].astype(np.int64), "root": nodes[forest(len(nodes), i, j)[at]]})

    pairs = tile_pairs(classes, ["label", "size"], "node", ["node", "n", "vector"], tile_size).drop("label", "size", "tile_a", "tile_b")
    found = stored(pairs.mapInPandas(compare, "node string, links long, root string"), "vector_links")
    joined = components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = classes.select("node", "n", "first").join(links, "node", "left").join(joined, "node", "left")
    grouped = grouped.select("node", "first", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = stored(grouped.join(firsts, "component").select("node", "n_links", "component_id"), "vector_groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(grouped, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all vectors of equal label with a cosine of 0.93 or more and group them."""
    return near_vectors(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding", "label"]))
