"""Pack tokenised documents into training sequences by vector best-fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed longest first; a piece goes to the open sequence that satisfies every capacity
and scores best, either by the smallest weighted norm of what stays free, or by the largest weighted dot
product of the piece's demand and the free room. A new sequence is opened only when none fits.

Pieces are dealt at random into groups of bounded size and each group is packed in one task, so work grows
in proportion to the input; a group leaves at most about one sequence partly filled.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import stored
from tidewater.llm.tokens import default_tokenizer, encode, word_ids
from tidewater.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, deal long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. The defaults for documents and attention cost are what a full sequence of
    ``tokens`` can reach at most; lower them to bound either."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    score: str = "norm"

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece. ``lengths`` must not exceed the capacity's tokens."""
    full = capacity.vector()
    weights = np.array(capacity.weights) / full**2
    if capacity.attention and lengths.size and int(lengths.max()) ** 2 > capacity.attention:
        raise ValueError("a piece alone exceeds the attention capacity")
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths[order[-1]] if len(order) else 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((len(lengths), 3))
    name = np.empty(len(lengths), np.int64)
    n_open = n_all = 0
    for i in order:
        length = float(lengths[i])
        need = np.array([length, 1.0, length * length])
        room = free[:n_open]
        fits = np.flatnonzero((room[:, 0] >= need[0]) & (room[:, 1] >= need[1]) & (room[:, 2] >= need[2]))
        if len(fits):
            if capacity.score == "norm":
                left = room[fits] - need
                at = fits[np.argmin((left * left) @ weights)]
            else:
                at = fits[np.argmax(room[fits] @ (weights * need))]
        else:
            at = n_open
            free[at], name[at] = full, n_all
            n_open, n_all = n_open + 1, n_all + 1
        sequence[i], offset[i] = name[at], int(full[0] - free[at, 0])
        free[at] -= need
        if free[at, 0] < smallest or free[at, 1] < 1:  # nothing that is left can join it
            n_open -= 1
            free[at], name[at] = free[n_open], name[n_open]
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int, known_words: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``max_tokens``: place, length, checksum."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = word_ids(tokenizer, known_words)
        seed = (TaskContext.get().partitionId() + 1) << 32
        n = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(words, text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), seed + n))
                    n += 1
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "deal"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: Capacity = Capacity(), group_size: int = 16384, known_words: int = 1_000_000) -> DataFrame:
    """One row per piece of every document with its sequence and its offset there.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text is the end id alone, a
    repeated row is packed as often as it occurs, a null doc_id stays null, and an empty table gives no rows.
    ``group_size`` is the mean number of pieces packed together, ``known_words`` how many words' ids a Python worker
    keeps (about 160 bytes each, also between jobs).
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity.tokens, known_words), "pack_pieces")
    n_groups = max(1, round(pieces.count() / group_size))

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("deal", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.drop(columns=["deal", "grp"]).assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("deal"), F.lit(n_groups)))
    return dealt.groupBy("grp").applyInPandas(fill, PACKED)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), default_tokenizer())
