"""Document fingerprints whose size follows the document: every shingle hash below a fixed fraction is kept.

The threshold is the same for all documents, so the sketch of a union is the union of sketches, and the share
of one sketch found in another estimates how much of one document another contains, however unequal they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import partitions
from tidewater.sources.tables import read_table

EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word of a byte array; a word's hash depends on its bytes alone."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    # Each byte is weighted by its place in its word.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int(place.max()) + 1, _ODD)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_SYMBOLS[data] * power[place])])
    return starts, _mix(sums[ends] - sums[starts] + lengths.astype(np.uint64))


def sketch(texts: list[str], words: int = 5, fraction: int = 8) -> list[np.ndarray]:
    """For each text, the sorted distinct 32-bit values of its shingle hashes in the lowest 1/``fraction``.

    A shingle is ``words`` consecutive words (a shorter text is one shingle). A text with shingles but none
    below the threshold keeps the last 32 bits of its smallest hash; a text without words has an empty sketch. Upper and lower
    case of A-Z count as equal.
    """
    raw = [text.encode("utf-8").lower() for text in texts]
    out: list[np.ndarray] = []
    i = 0
    while i < len(raw):
        j, size = i, 0
        while j < len(raw) and (j == i or size + len(raw[j]) <= 1 << 20):
            size += len(raw[j]) + 1
            j += 1
        data = np.frombuffer(b" ".join(raw[i:j]) + b" ", np.uint8)
        bounds = np.cumsum([0] + [len(r) + 1 for r in raw[i:j]])
        starts, hashes = _word_hashes(data)
        first = np.searchsorted(starts, bounds)
        n = np.diff(first)
        mixed = np.zeros(len(hashes), np.uint64)
        left = np.repeat(first[1:], n) - np.arange(len(hashes))  # words from here to the text's end
        for k in range(words):
            ahead = np.minimum(np.arange(len(hashes)) + k, len(hashes) - 1) if len(hashes) else []
            mixed = np.where(left > k, _mix(mixed * _ODD + hashes[ahead] + np.uint64(k)), mixed)
        whole = (left >= words) | ((np.repeat(n, n) < words) & (left == np.repeat(n, n)))
        top = np.uint64(2**64 // fraction)
        for a, b in zip(first[:-1], first[1:]):
            own = mixed[a:b][whole[a:b]]
            low = own[own < top]
            if len(low) or not len(own):
                # The kept range is spread over 32 bits.
                out.append(np.unique((low // np.uint64(max(1, (2**64 // fraction) >> 32))).astype(np.uint32)))
            else:
                out.append((own.min(keepdims=True) & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        i = j
    return out


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller document's shingles that the other has too; 1 for two empty sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both documents together."""
    return np.union1d(a, b)


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deal documents into ranges of descending doc_id, each followed by a copy of the next range's first.

    Adds ``slot`` (the range, 0 for the highest ids) and ``guest`` (true for the copy). Only range bounds and
    one doc_id per range reach the driver.
    """
    n = partitions(docs)
    ids = docs.select("doc_id")
    cuts = sorted({float(c) for c in ids.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)})
    cuts = cuts or [0.0]
    ranges = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="__id", outputCol="__range", handleInvalid="keep")

    def slotted(df: DataFrame) -> DataFrame:
        # The range of a null id is one above the others, so it comes first among ranges but last in order.
        dealt = ranges.transform(df.withColumn("__id", F.col("doc_id").cast("double")))
        slot = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(len(cuts) - F.col("__range"))
        return dealt.withColumn("slot", slot.cast("int")).drop("__id", "__range")

    firsts = slotted(ids).groupBy("slot").agg(F.max("doc_id").alias("first")).orderBy("slot").collect()
    visits = [(r["first"], firsts[i - 1]["slot"]) for i, r in enumerate(firsts)]
    hosts = docs.sparkSession.createDataFrame(visits, "first long, host int")
    owned = slotted(docs).withColumn("guest", F.lit(False))
    guests = docs.join(F.broadcast(hosts), F.col("doc_id").eqNullSafe(F.col("first")))  # one row per range
    guests = guests.select(*docs.columns, F.col("host").alias("slot"), F.lit(True).alias("guest"))
    return owned.unionByName(guests), len(cuts) + 1


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with that copy and the next document.

    The edited copy replaces the last floor(n / 2) of a text's n characters by the first as many of the next
    document's, in descending doc_id order; the first follows the last. Needs doc_id and text; a null text is
    empty, rows that repeat a doc_id follow each other in the order of their texts, null doc_ids come last,
    and an empty table gives no rows.
    """

    def compare(batches):
        held: list[tuple] = []  # the last row of a batch waits for its successor

        def results(rows):
            texts = [r[3] for r in rows]
            edited = [t[: len(t) - len(t) // 2] + u[: len(t) // 2] for t, u in zip(texts, texts[1:])]
            own, new = sketch(texts), sketch(edited)
            frame = pd.DataFrame(
                [
                    (r[2], len(r[3]), hashlib.sha256(e.encode("utf-8")).hexdigest(), _hex(a), _hex(b), containment(a, b), containment(a, c))
                    for r, s, e, a, b, c in zip(rows, rows[1:], edited, own, new, own[1:])
                    if not r[1] and r[0] == s[0]
                ],
                columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            rows = held + list(zip(batch["slot"], batch["guest"], batch["doc_id"].astype("Int64"), batch["text"]))
            yield results(rows)
            held = rows[-1:]

    dealt, n = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # A guest that repeats its doc_id counts once: its range's last row is followed by the first of them.
    placed = dealt.repartitionById(n, F.col("slot")).sortWithinPartitions("slot", "guest", F.desc_nulls_last("doc_id"), "text")
    return placed.select("slot", "guest", "doc_id", "text").mapInPandas(compare, EDITED)


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and compare each with an edited copy and with its neighbour."""
    return compare_edited(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
