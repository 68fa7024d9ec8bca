"""Near-duplicate documents by SimHash: texts whose 64-bit fingerprints differ in few bits.

Candidates come from bit counts. A fingerprint is cut into segments and mapped to the vector of their bit
counts; the Manhattan distance of two such vectors never exceeds the number of differing bits. The segments
form six groups, so two fingerprints within four bits agree on the counts of at least two: each choice of two
groups is a grid whose cells are compared on their own. Within a cell, pairs whose count vectors lie too far apart
are passed over and the rest are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.groups import components, forest, tile_pairs
from tidewater.llm.shared import stored
from tidewater.sources.tables import read_table

SEED = 42
AGREE = 2  # groups of segments whose counts make a cell
FEW = 16  # fingerprints of a cell that is compared together with others


def fingerprint(text: str | None, words: int = 4) -> int:
    """64 bits, each set if it is set in over half the shingle hashes; 0 for a text without words."""
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        return xxh64_intdigest(b" ".join(parts), SEED)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: 1 - words].tolist(), ends[words - 1 :].tolist())], "<u8")
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, fingerprint (as a signed 64-bit integer) and row_key, if present, of every row."""
    keys = [c for c in docs.columns if c == "row_key"]

    def compute(batches):
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fp": values} | {c: batch[c] for c in keys})

    return docs.select("doc_id", "text", *keys).mapInPandas(compute, ", ".join(["doc_id long", "fp long", *(f"{c} string" for c in keys)]))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(max_bits: int):
    """For every grid, an expression of a fingerprint's cell: the bit counts of the grid's segments, two bits each."""
    low = F.lit(sum(1 << i for i in range(0, 64, 2)))
    after = F.shiftrightunsigned("fp", 1)
    one = F.col("fp").bitwiseXOR(after).bitwiseAND(low)
    both = F.col("fp").bitwiseAND(after).bitwiseAND(low)
    counts = one.bitwiseOR(F.shiftleft(both, 1))
    groups = [sum(3 << 2 * int(i) for i in members) for members in np.array_split(np.arange(32), max_bits + AGREE)]
    masks = [_signed(sum(chosen)) for chosen in combinations(groups, AGREE)]
    return F.array(*[F.struct(F.lit(g).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell")) for g, mask in enumerate(masks)])


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs within ``max_bits``: first by the distance of bit counts per 16 bits, then exactly."""
    counts = lambda x: np.bitwise_count(x.view("<u2").reshape(-1, 4)).astype(np.int8)
    ca, cb = counts(a), counts(b)
    left, right = [], []
    for at in range(0, len(a), 256):
        bound = np.zeros((len(ca[at : at + 256]), len(b)), np.int8)
        for k in range(4):
            bound += np.abs(ca[at : at + 256, k, None] - cb[None, :, k])
        i, j = np.nonzero(bound <= max_bits)
        close = np.bitwise_count(a[at + i] ^ b[j]) <= max_bits
        left.append(at + i[close])
        right.append(j[close])
    return np.concatenate(left), np.concatenate(right)


def _near_in_few(cells: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints within ``max_bits`` of another of their cell. All cells are compared at once: each fingerprint with the
    one after it, then with the next but one, and so on."""
    prints = np.concatenate(cells)
    cell = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    left, right = [], []
    for k in range(1, max(map(len, cells))):
        a, b = prints[:-k], prints[k:]
        close = (cell[:-k] == cell[k:]) & (np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= max_bits)
        left.append(a[close])
        right.append(b[close])
    return np.concatenate(left), np.concatenate(right)


def links(prints: DataFrame, max_bits: int, tile_size: int = 4096) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``max_bits`` of each other in chains."""

    def compare(batches):
        for batch in batches:
            few = batch["b_fp"].isna() & (batch["a_fp"].map(len) <= FEW) & (batch["a_fp"].map(len) > 1)
            if few.any():
                a, b = _near_in_few([np.asarray(c, np.int64) for c in batch["a_fp"][few]], max_bits)
                yield pd.DataFrame({"a": a, "b": b})
            for a, b in zip(batch["a_fp"][~few], batch["b_fp"][~few]):
                a = np.asarray(a, np.int64)
                both = a if b is None else np.concatenate([a, np.asarray(b, np.int64)])
                other = a if b is None else both[len(a) :]
                i, j = _near(a.view(np.uint64), other.view(np.uint64), max_bits)
                root = forest(len(both), i, j + (0 if b is None else len(a)))
                at = np.flatnonzero(root != np.arange(len(both)))
                if len(at):
                    yield pd.DataFrame({"a": both[root[at]], "b": both[at]})

    placed = prints.select("fp", F.inline(_cells(max_bits)))
    pairs = tile_pairs(placed, ["grid", "cell"], "fp", ["fp"], tile_size)
    return pairs.select("a_fp", "b_fp").mapInPandas(compare, "a long, b long")


def _groups(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, a row per distinct fingerprint ``fp``, with the component that its links reach."""
    joined = components(links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return classes.join(joined, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over linked fingerprints.

    Needs doc_id and text. Null and blank texts have fingerprint zero and are linked with each other; repeated
    rows are returned as often as they occur; a null doc_id gets the component of its fingerprint; an empty
    table gives no rows.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint_classes")
    grouped = _groups(classes, max_bits)
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = stored(grouped.join(firsts, "component").select("fp", "component_id"), "fingerprint_groups")
    return prints.join(labelled, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    It is the row with the group's smallest doc_id; null ids come last. Rows are told apart by doc_id and text, so
    different texts under one doc_id, or under none, each count for their own group.
    """
    # No id holds a space, so the first one ends it.
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit(""))))
    prints = fingerprints(docs.select("doc_id", "text", key.alias("row_key")), words)
    leader = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    classes = stored(prints.groupBy("fp").agg(F.min(leader).alias("leader")), "fingerprint_classes")
    leaders = _groups(classes, max_bits).groupBy("component").agg(F.min("leader").alias("leader")).select("leader.row_key")
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("document"))
    counts = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if counts["rows"] != counts["ids"]:
        rows = rows.dropDuplicates(["row_key"])
    return rows.join(leaders, "row_key", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in four bits or fewer."""
    return near_duplicates(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
