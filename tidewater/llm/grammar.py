"""Token ids stored as grammar-compressed shards that can be decoded at any document.

A shard holds the ids of consecutive documents. Re-Pair compression replaces frequent pairs of neighbouring
ids by new symbols, round after round, until a round saves too little. The shard keeps the rules, how many
ids each rule expands to, and the remaining symbols, so a reader finds a document by summing expansion
lengths and expands only the symbols that cover it.

Shards are rows of a Parquet table with the columns part, seq (their order), doc_ids, lengths (ids per
document), rules (two little-endian unsigned 32-bit symbols each; rule r defines symbol base + r), spans (ids
per rule), base and symbols. They follow ascending doc_id.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import partitions
from tidewater.llm.tokens import default_tokenizer, encode, word_ids
from tidewater.session import new_folder
from tidewater.sources.tables import read_table

SLOTS = 1 << 19
SHARDS = "part int, seq int, n_ids long, doc_ids array<long>, lengths array<long>, base long, rules binary, spans binary, symbols binary"
DOCUMENTS = "part int, seq int, doc_id long, before long, n_tokens long, ids_crc32 long"


def compress(ids: np.ndarray, base: int, min_count: int = 16, max_rounds: int = 12, min_gain: float = 0.01):
    """Re-Pair: (symbols, rules [n, 2], ids per rule).

    Each round counts all neighbouring pairs and replaces those that occur at least ``min_count`` times, from
    left to right where occurrences overlap. It ends after ``max_rounds``, or when a round shortens the
    sequence by less than ``min_gain``.
    """
    seq = ids.astype(np.int64)
    rules, spans = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
    n_rules = 0
    for _ in range(max_rounds):
        if len(seq) < 2:
            break
        pairs = (seq[:-1] << 32) | seq[1:]
        # Pairs are counted in slots. A slot counts one of its pairs; any others have their turn in later rounds.
        slots = ((pairs * 0x1E3779B97F4A7C15) >> 43) & (SLOTS - 1)
        owner = np.zeros(SLOTS, np.int64)
        owner[slots] = pairs
        own = np.flatnonzero(owner[slots] == pairs)
        often = np.bincount(slots[own], minlength=SLOTS) >= min_count
        number = np.cumsum(often) - 1
        at = own[often[slots[own]]]
        rule = number[slots[at]]
        found = owner[often]
        if not len(at):
            break
        # In a run of overlapping occurrences, every second one is replaced.
        first = np.flatnonzero(np.append(True, np.diff(at) != 1))
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        at, rule = at[place % 2 == 0], rule[place % 2 == 0]
        new = np.stack([found >> 32, found & 0xFFFFFFFF], 1)
        known = np.concatenate(spans)
        length = lambda s: np.where(s < base, 1, known[np.maximum(s - base, 0)] if len(known) else 1)
        seq[at] = base + n_rules + rule
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        rules.append(new)
        spans.append(length(new[:, 0]) + length(new[:, 1]))
        n_rules += len(new)
        before, seq = len(seq), seq[keep]
        if before - len(seq) < min_gain * before:
            break
    return seq, np.concatenate(rules), np.concatenate(spans)


def expand(symbols: np.ndarray, base: int, rules: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""

    def replace(symbols: np.ndarray, known: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Every symbol by its stretch of ``known``, which holds the expansions of the first rules."""
        made = symbols >= base
        rule = symbols[made] - base
        width, source = np.ones(len(symbols), np.int64), np.arange(len(known), len(known) + len(symbols))
        width[made], source[made] = spans[rule], starts[rule]
        place = np.cumsum(width) - width
        return np.concatenate([known, symbols])[np.repeat(source - place, width) + np.arange(int(width.sum()))]

    starts = np.cumsum(spans) - spans
    known, done = np.empty(0, np.int64), 0
    while done < len(rules):
        # As many rules as use only those already expanded.
        later = np.flatnonzero(rules[done:].max(1) >= base + done)
        stop = done + int(later[0]) if len(later) else len(rules)
        known = np.concatenate([known, replace(rules[done:stop].ravel(), known, starts)])
        done = stop
    return replace(symbols, known, starts)


def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, ids per rule) of a stored shard."""
    whole = lambda b: np.frombuffer(b, "<u4").astype(np.int64)
    return whole(row["symbols"]), whole(row["rules"]).reshape(-1, 2), whole(row["spans"])


def read_document(row, k: int) -> np.ndarray:
    """The ids of the ``k``-th document of a stored shard; only the symbols that cover it are expanded."""
    symbols, rules, spans = unpack(row)
    start = int(np.sum(row["lengths"][:k]))
    stop = start + int(row["lengths"][k])
    width = np.ones(len(symbols), np.int64)
    made = symbols >= row["base"]
    width[made] = spans[symbols[made] - row["base"]]
    ends = np.cumsum(width)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = start - int(ends[a] - width[a])
    return expand(symbols[a:b], row["base"], rules, spans)[skip : skip + stop - start]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = 1_000_000) -> None:
    """Encode every document, append ``end_id`` and write the shards to ``path``, ascending by doc_id.

    A shard closes with the document that takes it to ``shard_ids`` ids. A null text is empty, null doc_ids
    come first, rows that repeat a doc_id are all kept, and an empty table gives no shards.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shard(part: int, seq: int, doc_ids: list, texts: list):
        ids = np.frombuffer(b"".join(texts), "<u4")
        base = 1 << 20  # above any vocabulary's ids
        symbols, rules, spans = compress(ids, base)
        raw = lambda a: a.astype("<u4").tobytes()
        lengths = [len(t) // 4 for t in texts]
        return pd.DataFrame({"part": [part], "seq": [seq], "n_ids": [len(ids)], "doc_ids": [doc_ids], "lengths": [lengths], "base": [base], "rules": [raw(rules)], "spans": [raw(spans)], "symbols": [raw(symbols)]})

    def encode_part(batches):
        words, part, seq, size = word_ids(tokenizer), TaskContext.get().partitionId(), 0, 0
        doc_ids, texts = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(encode(words, text) + end)
                size += len(texts[-1]) // 4
                if size >= shard_ids:
                    yield shard(part, seq, doc_ids, texts)
                    doc_ids, texts, seq, size = [], [], seq + 1, 0
        if doc_ids:
            yield shard(part, seq, doc_ids, texts)

    ordered = docs.select("doc_id", "text").repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode_part, SHARDS).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards at ``path``: per document its first id's place in the whole, its length and checksum."""
    shards = spark.read.schema(SHARDS).parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                symbols, rules, spans = unpack(row)
                ids = expand(symbols, row["base"], rules, spans).astype("<u4")
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, stops)]
                doc_ids = pd.array([None if pd.isna(d) else int(d) for d in row["doc_ids"]], "Int64")
                yield pd.DataFrame({"part": row["part"], "seq": row["seq"], "doc_id": doc_ids, "before": starts, "n_tokens": row["lengths"], "ids_crc32": sums})

    # Offsets in two steps, so that no task orders all shards: parts first, then the shards within each part.
    sizes = shards.select("part", "seq", "n_ids")
    earlier = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    places = sizes.select("part", "seq", earlier(Window.partitionBy("part").orderBy("seq")).alias("shard_start")).join(parts, "part")
    documents = shards.mapInPandas(decode, DOCUMENTS).join(places, ["part", "seq"])
    return documents.select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids as grammar-compressed shards and read every document back from them."""
    path = new_folder(spark, "token_ids")
    write_ids(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), path, default_tokenizer())
    return read_ids(spark, path)
