"""Remove long passages that occur more than once in a corpus, by a distributed sort of suffixes.

Sorting the suffix at every byte would exchange hundreds of bytes per byte of text, so suffixes are sampled by
content: of every ``width`` neighbouring positions, the one whose next k bytes hash lowest is an anchor. All
strings of the sought length that share an anchor form a stretch. A stretch's key is the fingerprint of the
anchor's suffix up to k bytes, then that of the whole stretch, so that equal strings meet as neighbours in the
order of keys:

* the anchor's suffix occurs nowhere else: no string of the stretch does;
* wherever it occurs, the stretches are equal: all their strings are repeated;
* otherwise the stretch is sampled again with a smaller width, at last 1, where a string is its own stretch.

Tasks exchange sorted, front-coded runs of keys and merge them with loser trees (see ``runs``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import runs
from tidewater.llm.shared import partitions, stored
from tidewater.sources.tables import read_table

BLOCK = 1 << 18  # text bytes hashed at a time
RUN_KEYS = 1 << 18  # keys gathered before a run is closed

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_rng = np.random.default_rng(3)
_ODD = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93]
_BYTES = [_rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in _ODD]


@dataclass
class _Powers:
    """Powers of a hash's multiplier and of its inverse, extended on demand."""

    base: int
    up: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))
    down: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            power = lambda b: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
            self.up, self.down = power(self.base), power(pow(self.base, -1, 2**64))


_POWERS = [_Powers(b) for b in _ODD]


def _prefixes(data: np.ndarray, which: int) -> np.ndarray:
    """Hashes of all prefixes; a substring's hash is their difference, moved to the origin."""
    powers = _POWERS[which]
    powers.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[which][data] * powers.up[: len(data)], out=out[1:])
    return out


def _substrings(prefixes: np.ndarray, which: int, start, stop) -> np.ndarray:
    h = (prefixes[stop] - prefixes[start]) * _POWERS[which].down[start]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks of that size."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Other numbers for hashes, one for each, that are spread evenly even if the hashes are low."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_ODD[0])
    return h ^ (h >> np.uint64(32))


def stretches(data: np.ndarray, usable: np.ndarray, length: int, width: int):
    """(start, strings, anchor hash, stretch hash) of each stretch of neighbouring strings that share an anchor.

    ``usable`` marks the positions at which a string of ``length`` bytes may start.
    """
    k = length - width + 1
    first = _prefixes(data, 0)
    at = np.arange(len(data) - k + 1)
    grams = _substrings(first, 0, slice(0, len(at)), slice(k, None))
    # The position in the low bits makes the leftmost of equal anchors win, and tells which one won.
    place = np.uint64((1 << max(1, len(data).bit_length())) - 1)
    anchor = (_window_min((grams & ~place) | at.astype(np.uint64), width) & place).astype(np.int64)
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (usable[1:] != usable[:-1])
    start = np.flatnonzero(change)
    stop = np.append(start[1:], len(anchor))
    own = usable[start]
    start, stop = start[own], stop[own]
    # Anchors were chosen for their low hashes, which would crowd into the first key ranges.
    return start, stop - start, _spread(grams[anchor[start]]), _substrings(_prefixes(data, 1), 1, start, stop - 1 + length)


def _small(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs; the first byte is their size."""
    size = next(s for s in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << 8 * s)
    return bytes([size]) + values.astype(f"<u{size}").tobytes()


def _large(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


# A run is stored as one row that says where its stretches are (part -1), and one row of keys for each key range.
RUN = "run long, part int, shared binary, rest binary, many binary, mixed binary, doc_low long, doc binary, start binary, strings binary, held binary"
FOUND = "doc long, settled boolean, begins array<long>, ends array<long>"


def _runs(run: int, found: list[tuple], n_parts: int, last: bool) -> pd.DataFrame:
    """Sort gathered stretches into one run and cut its keys by ranges.

    Stretches with the same anchor become one key, however many they are; ``many`` tells that there are several,
    ``mixed`` that they differ.
    """
    doc, start, strings, anchor, whole = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((whole, anchor))
    doc, start, strings, anchor, whole = (x[order] for x in (doc, start, strings, anchor, whole))
    new, differs = np.ones(len(doc), bool), np.zeros(len(doc), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    differs[1:] = (whole[1:] != whole[:-1]) & ~new[1:]
    if last:
        new, differs = new | differs, np.zeros(len(doc), bool)
    first = np.flatnonzero(new)
    held = np.diff(np.append(first, len(doc)))
    mixed = np.logical_or.reduceat(differs, first)
    keys = runs.symbols(anchor[first], whole[first])
    part = ((anchor[first] >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    low = int(doc.min())
    # Two documents can lie more than 2**63 apart: differences are unsigned, and wrap back when added to the lowest.
    places = (low, _small((doc - low).view(np.uint64)), _small(start), _small(strings), _small(held))
    rows = [(run, -1, None, None, None, None, *places)]
    for a, b in zip(edges, np.append(edges[1:], len(part))):
        flags = (np.packbits(x[a:b]).tobytes() for x in (held > 1, mixed))
        rows.append((run, int(part[a]), *runs.front_code(keys[a:b]), *flags, low, None, None, None, None))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RUN.split(", ")])


def _sorted_runs(regions: DataFrame, length: int, width: int) -> DataFrame:
    """Sorted runs of the stretches in ``regions`` (doc, starts, parts: byte strings and where they begin)."""
    n_parts = partitions(regions)

    def sort(batches):
        gathered, n = [], 0
        numbers = count(TaskContext.get().partitionId() << 32)
        block: list[tuple[int, int, np.ndarray]] = []

        def hashed():
            data = np.concatenate([b[2] for b in block])
            sizes = np.array([len(b[2]) for b in block])
            begins = np.cumsum(sizes) - sizes
            usable = np.ones(len(data) - length + 1, bool)
            for stop in np.cumsum(sizes)[:-1]:
                usable[max(0, stop - length + 1) : stop] = False
            start, strings, anchor, whole = stretches(data, usable, length, width)
            of = np.searchsorted(begins, start, "right") - 1
            docs, offsets = np.array([b[0] for b in block]), np.array([b[1] for b in block])
            return docs[of], start - begins[of] + offsets[of], strings, anchor, whole

        size = 0
        for batch in batches:
            for doc, starts, parts in zip(batch["doc"], batch["starts"], batch["parts"]):
                for begin, part in zip(starts, parts):
                    data = np.frombuffer(part, np.uint8)
                    # Very long texts are cut into blocks that overlap by all but one byte of a string.
                    for a in range(0, max(0, len(data) - length + 1), BLOCK):
                        block.append((doc, begin + a, data[a : a + BLOCK + length - 1]))
                        size += len(block[-1][2])
                        if size >= BLOCK:
                            gathered.append(hashed())
                            n, size = n + len(gathered[-1][0]), 0
                            block.clear()
                            if n >= RUN_KEYS:
                                yield _runs(next(numbers), gathered, n_parts, width == 1)
                                gathered, n = [], 0
        if block:
            gathered.append(hashed())
        if gathered:
            yield _runs(next(numbers), gathered, n_parts, width == 1)

    return stored(regions.mapInPandas(sort, RUN), "repeat_runs")


def _merged(keys: DataFrame, last: bool) -> DataFrame:
    """(run, part, state): for each key a byte that says whether its anchor occurs nowhere else (0), in unequal
    stretches (1) or only in equal ones (2)."""

    def merge(batches):
        by_part: dict[int, list] = {}
        for batch in batches:
            for part, *row in batch.itertuples(index=False):
                by_part.setdefault(part, []).append(row)
        for part, own in by_part.items():
            decoded = [runs.front_decode(shared, rest) for _, shared, rest, _, _ in own]
            sizes = [len(k) for k, _ in decoded]
            many, mixed = (
                np.concatenate([np.unpackbits(np.frombuffer(row[i], np.uint8), count=n) for row, n in zip(own, sizes)]) for i in (3, 4)
            )
            order, shared = runs.merge(decoded)
            new = shared < (runs.SYMBOLS if last else runs.SYMBOLS // 2)
            group = np.cumsum(new) - 1
            repeated = np.bincount(group, 1 + many[order]) > 1
            unequal = np.bincount(group, mixed[order] | (~new & (shared < runs.SYMBOLS))) > 0
            state = np.empty(len(order), np.uint8)
            state[order] = np.where(repeated, np.where(unequal, 1, 2), 0)[group]
            states = [x.tobytes() for x in np.split(state, np.cumsum(sizes)[:-1])]
            yield pd.DataFrame({"run": [row[0] for row in own], "part": part, "state": states})

    n_parts = partitions(keys)
    columns = keys.select("part", "run", "shared", "rest", "many", "mixed")
    return columns.repartitionById(n_parts, F.col("part")).mapInPandas(merge, "run long, part int, state binary")


def _found(sorted_runs: DataFrame, last: bool) -> DataFrame:
    """Ranges of positions whose strings have an anchor that occurs more than once, by document; ``settled`` if all
    those strings are repeated.

    Only keys are merged, at most one of each anchor from a run. The stretches stay with their run, where those of
    a document are neighbours again, so that a passage with very many copies weighs on no single task.
    """

    def place(batches):
        for batch in batches:
            for low, doc, start, strings, held, states in batch.itertuples(index=False):
                state = np.frombuffer(b"".join(s["state"] for s in sorted(states, key=lambda s: s["part"])), np.uint8)
                state = np.repeat(state, _large(held))
                at = np.flatnonzero(state)
                if not len(at):
                    continue
                doc, start, state = _large(doc)[at] + low, _large(start)[at], state[at]
                stop = start + _large(strings)[at]
                order = np.lexsort((start, doc, state))
                doc, start, stop, state = (x[order] for x in (doc, start, stop, state))
                other = np.append(True, (doc[1:] != doc[:-1]) | (state[1:] != state[:-1]))
                first = np.flatnonzero(other | np.append(True, start[1:] > stop[:-1]))
                begins, ends = start[first], np.maximum.reduceat(stop, first)
                cuts = np.flatnonzero(other[first])
                yield pd.DataFrame({
                    "doc": doc[first[cuts]], "settled": state[first[cuts]] == 2,
                    "begins": np.split(begins, cuts[1:]), "ends": np.split(ends, cuts[1:]),
                })

    states = _merged(sorted_runs.where("part >= 0"), last).groupBy("run").agg(F.collect_list(F.struct("part", "state")).alias("states"))
    places = sorted_runs.where("part < 0").select("run", "doc_low", "doc", "start", "strings", "held")
    both = places.join(states.hint("merge"), "run").drop("run")
    return stored(both.mapInPandas(place, FOUND), "repeats_found")


def _joined(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as maximal runs, ascending."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(new[1:], True)]


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends")))


def _narrowed(regions: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """The parts of ``regions`` that hold the strings still in question."""

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, starts, parts, begins, ends in batch.itertuples(index=False):
                a, b = _joined(np.asarray(begins, np.int64), np.asarray(ends, np.int64))
                starts = np.asarray(starts, np.int64)
                of = np.searchsorted(starts, a, "right") - 1
                rows.append((doc, a.tolist(), [parts[r][i - starts[r] : j - starts[r] - 1 + length] for i, j, r in zip(a.tolist(), b.tolist(), of)]))
            yield pd.DataFrame(rows, columns=["doc", "starts", "parts"])

    # Both sides grow with the corpus, so they are never broadcast.
    both = regions.join(_by_document(open_).hint("merge"), "doc").select("doc", "starts", "parts", "begins", "ends")
    return stored(both.mapInPandas(cut, "doc long, starts array<long>, parts array<binary>"), "repeat_regions")


def repeated_spans(texts: DataFrame, length: int, widths: tuple[int, ...] | None = None) -> DataFrame:
    """(doc, spans): for each text with repeated strings of ``length`` bytes, the maximal runs of bytes they cover.

    ``texts`` has doc, a unique long, and data, a binary. ``widths`` are those of the successive samples, falling
    to 1; any give the same result.
    """
    widths = widths or tuple(dict.fromkeys((max(1, length * 5 // 8), max(1, min(16, length // 4)), 1)))
    regions = texts.where(F.length("data") >= length).select("doc", F.array(F.lit(0).cast("long")).alias("starts"), F.array("data").alias("parts"))
    settled = []
    for width in widths:
        found = _found(_sorted_runs(regions, length, width), width == 1)
        settled.append(found.where("settled"))
        if width > 1:
            regions = _narrowed(regions, found.where("NOT settled"), length)
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)

    def cover(batches):
        for batch in batches:
            rows = []
            for doc, begins, ends in batch.itertuples(index=False):
                a, b = _joined(np.asarray(begins, np.int64), np.asarray(ends, np.int64) - 1 + length)
                rows.append((doc, [{"start": i, "stop": j} for i, j in zip(a.tolist(), b.tolist())]))
            yield pd.DataFrame(rows, columns=["doc", "spans"])

    return _by_document(found).mapInPandas(cover, "doc long, spans array<struct<start:int,stop:int>>")


def _doc(docs: DataFrame) -> Column:
    """A long that tells documents apart: doc_id, or a hash of it and the text if ids are null or repeated."""
    counts = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    return (F.col("doc_id").cast("long") if counts["rows"] == counts["ids"] else F.xxhash64("doc_id", "text")).alias("doc")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(document, spans, kept): every row of ``docs`` as a struct, the byte runs removed from its UTF-8 text, and
    the remaining bytes joined.

    A byte goes if a string of ``length`` bytes that also starts anywhere else in the corpus, or elsewhere in
    the same text, covers it. A null text is empty. Rows may repeat a doc_id: different texts count as different
    documents, and equal rows as copies of each other. An empty table gives no rows.
    """
    rows = docs.select(_doc(docs), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"), F.struct("*").alias("document"))
    spans = stored(repeated_spans(rows.select("doc", "data"), length), "repeated_spans")
    none = F.array().cast("array<struct<start:int,stop:int>>")
    both = rows.join(spans.hint("merge"), "doc", "left").withColumn("spans", F.coalesce("spans", none))
    # What is kept lies between the end of one span and the start of the next.
    begins = F.concat(F.array(F.lit(0)), F.col("spans.stop"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("data")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(F.col("data"), a + 1, b - a))
    kept = F.when(F.size("spans") == 0, F.col("data")).otherwise(F.aggregate(pieces, F.lit(b""), lambda joined, piece: F.concat(joined, piece)))
    return both.select("document", "spans", kept.alias("kept"))


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes taken out of text, and n_chars, if present, brought up to date.

    Texts without repeats stay as they are, null included. A document that loses all but white space is dropped.
    """

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        """Bytes as text, without the pieces of characters that a cut has left."""
        return kept.map(lambda b: None if b is None else b.decode("utf-8", "ignore"))

    done = remove_repeats(docs, length).select("document", F.when(F.size("spans") > 0, readable("kept")).alias("left"))
    return _with_texts(docs, done)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text begin and end. White space separates words; a Chinese or Japanese character,
    written without it, is a word of its own."""
    inside = ~_SPACE[data]
    single = (data >= 0xE3) & (data <= 0xE9)  # first of the character's three bytes
    new = single | np.append(True, ~inside[:-1])[: len(data)]
    new[3:] |= single[:-3]
    new &= inside
    return np.flatnonzero(new), np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)[: len(data)]) + 1


def _word_hashes(data: np.ndarray) -> bytes:
    """32 bits for each word of a text."""
    starts, stops = _words(data)
    out = np.empty(len(starts), "<u4")
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(stops, starts[a] + BLOCK, "right")))
        prefixes = _prefixes(data[starts[a] : stops[b - 1]], 0)
        out[a:b] = _substrings(prefixes, 0, starts[a:b] - starts[a], stops[a:b] - starts[a]) & np.uint64(0xFFFFFFFF)
        a = b
    return out.tobytes()


def without_passages(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with repeated passages of ``words`` or more words taken out of text, and n_chars, if present, brought
    up to date.

    Words are compared, whatever white space lies between them; that which follows a passage goes with it. Texts
    without repeats stay as they are, null included. A document that loses all its words is dropped.
    """

    def read(batches):
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "data": [_word_hashes(np.frombuffer(b, np.uint8)) for b in batch["data"]]})

    @F.pandas_udf("string")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for data, begin, end in zip(texts, begins, ends):
            if data is None:
                out.append(None)
                continue
            starts = np.append(_words(np.frombuffer(data, np.uint8))[0], len(data))
            # A span can reach into a word whose hash begins or ends alike; such a word stays.
            stops = starts[np.asarray(end) // 4].tolist()
            out.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts[-(-np.asarray(begin) // 4)].tolist(), len(data)])).decode("utf-8"))
        return pd.Series(out, dtype=object)

    doc, data = _doc(docs), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    hashes = docs.select(doc, data).mapInPandas(read, "doc long, data binary")
    spans = stored(repeated_spans(hashes, 4 * words), "repeated_passages")
    both = docs.select(doc, F.struct("*").alias("document")).join(spans.hint("merge"), "doc", "left")
    left = cut(F.when(F.col("spans").isNotNull(), F.col("document.text").cast("binary")), F.col("spans.start"), F.col("spans.stop"))
    return _with_texts(docs, both.select("document", left.alias("left")))


def _with_texts(docs: DataFrame, done: DataFrame) -> DataFrame:
    """The columns of ``docs`` from (document, left), with what is left of each text, or null if it is unchanged."""
    text = F.coalesce("left", "document.text")
    changed = {"text": text, "n_chars": F.when(F.col("left").isNull(), F.col("document.n_chars")).otherwise(F.length("left")) if "n_chars" in docs.columns else None}
    columns = [changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns]
    return done.where(F.col("left").isNull() | F.col("left").rlike(r"\S")).select(*columns)


def deduplicated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """What ``remove_repeats`` does to each document: its bytes before, those removed, in how many runs, the hash of the
    rest, and the rest as ``text``, where characters that a cut has left incomplete read as U+FFFD."""
    done = remove_repeats(docs, length)
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long")
    return done.select(
        "document.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated string of 400 bytes from all documents and report what is left of each."""
    return deduplicated_spans(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
