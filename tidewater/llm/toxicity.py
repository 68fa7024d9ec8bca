"""Toxic documents found by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of two hashed vectors, one for the word and one for its first letters, so that
unseen forms of a known stem are recognised. Filters one, two and three words wide slide over the text, each
filter's largest response is kept, and a logistic unit turns these into a score. The network learns from all
labelled documents: Spark tasks train copies of it side by side, each on its share of the texts, and after each round
the copies are averaged. Scoring runs over whole texts in Spark tasks too. Texts alone decide a score. Thresholds for rejecting documents are calibrated per language on rows kept out of training.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

WIDTHS = (1, 2, 3)
BUCKETS, SIZE, FILTERS = 1 << 17, 8, 8
# A task trains on about so many bytes of text.
SHARE_BYTES = 16 << 20
# Copies of the network are averaged so often.
ROUNDS = 3
_FOLD = bytes(ord(c.lower()) if (c := chr(i)).isalnum() and i < 128 else i if i >= 128 else 32 for i in range(256))


@dataclass
class ToxicityModel:
    """Weights of the network, and the rejection threshold of each language."""

    embeddings: np.ndarray  # [buckets, size]
    filters: np.ndarray  # [slots, size, filters]; a filter of width w uses w slots
    bias: np.ndarray  # [widths, filters]
    output: np.ndarray  # [widths * filters]
    offset: float
    threshold: float = 0.3
    by_language: dict[str, float] = field(default_factory=dict)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_FOLD).split()


def _buckets(words: list[bytes], n: int) -> np.ndarray:
    """[words, 2]: the buckets of each word and of its first four bytes."""
    return np.array([(zlib.crc32(w) % n, zlib.crc32(b"^" + w[:4]) % n) for w in words], np.int64).reshape(-1, 2)


class _Vocabulary(dict):
    """Word -> number, in the order of first sight; number 0 stands for the padding after a text."""

    def __init__(self):
        super().__init__()
        self.words: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.words.append(word)
        self[word] = number = len(self.words)
        return number

    def read(self, text: str | None) -> np.ndarray:
        words = _words(text)
        out = np.zeros(len(words) + max(WIDTHS), np.int64)
        out[: len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return out


def _slots():
    """(width's index, its first slot, width) for each width."""
    at = 0
    for k, width in enumerate(WIDTHS):
        yield k, at, width
        at += width


def _respond(response: np.ndarray, ids: np.ndarray, starts: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
    """Per width, every position's filter responses; ``response`` [word, slot, filter] holds each word's share.
    Positions that would reach into the next text see only padding."""
    out = []
    for k, at, width in _slots():
        total = response[ids, at]
        for j in range(1, width):
            total[: len(ids) - j] += response[ids[j:], at + j]
        out.append(total + bias[k])
    return out


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of each label a bucket's words occur."""
    for rows in batches:
        counts = np.zeros((2, BUCKETS), np.int64)
        for text, label in zip(rows["text"], rows["toxic"]):
            counts[int(label), np.unique(_buckets(list(set(_words(text))), BUCKETS))] += 1
        seen = np.flatnonzero(counts.sum(0))
        yield pd.DataFrame({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def _start(counts: np.ndarray, totals: np.ndarray, seed: int = 7) -> list[np.ndarray]:
    """The untrained network. The first embedding component starts from how much likelier a word is in documents
    labelled 1, shrunk for rare words."""
    rng = np.random.default_rng(seed)
    share = np.log((counts + 0.5) / (totals[:, None] + 1))
    seen = counts.sum(0)
    embeddings = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] += (share[1] - share[0]) * seen / (seen + 5)
    weights = rng.normal(0, 0.2, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32)
    weights[:, 0] = np.abs(weights[:, 0]) + 0.1
    bias = np.full((len(WIDTHS), FILTERS), -0.1, np.float32)
    return [embeddings, weights, bias, np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), np.full(1, -3.0, np.float32)]


def _train(values: list[np.ndarray], past: list[np.ndarray], texts: list[str], labels: np.ndarray, passes: int, seed: int, rate: float = 0.05) -> None:
    """Go through the texts ``passes`` times, 32 at a time, and improve the network's ``values`` in place by Adagrad;
    ``past`` holds its sums of squares."""
    rng = np.random.default_rng(seed)
    vocabulary = _Vocabulary()
    docs = [vocabulary.read(t) for t in texts]
    parts = np.concatenate([np.zeros((1, 2), np.int64), _buckets(vocabulary.words, BUCKETS)])
    embeddings, weights, bias, output, offset = values
    for _ in range(passes):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), 32):
            some = order[at : at + 32]
            ids = np.concatenate([docs[d] for d in some])
            starts = np.cumsum([0] + [len(docs[d]) for d in some[:-1]])
            words, local = np.unique(ids, return_inverse=True)
            vectors = embeddings[parts[words]].sum(1)
            vectors[words == 0] = 0
            response = np.einsum("vd,sdf->vsf", vectors, weights, optimize=True)
            maps = _respond(response, local, starts, bias)
            best = [np.maximum.reduceat(m, starts) for m in maps]
            pooled = np.concatenate([np.maximum(b, 0) for b in best], 1)
            score = 1 / (1 + np.exp(-np.clip(pooled @ output + offset, -30, 30)))
            error = ((score - labels[some]) / len(some)).astype(np.float32)
            slope = error[:, None] * output * (pooled > 0)
            g_weights, g_bias, g_words = np.zeros_like(weights), np.zeros_like(bias), np.zeros_like(vectors)
            text_of = np.repeat(np.arange(len(some)), np.diff(np.append(starts, len(ids))))
            for k, first, width in _slots():
                g = slope[:, k * FILTERS : (k + 1) * FILTERS]
                g_bias[k] = g.sum(0)
                place = np.zeros((len(some), FILTERS), np.int64)
                hit, which = np.nonzero(maps[k] == best[k][text_of])
                place[text_of[hit], which] = hit
                for j in range(width):
                    word = local[np.minimum(place + j, len(ids) - 1)]
                    g_weights[first + j] = np.einsum("bf,bfd->df", g, vectors[word])
                    np.add.at(g_words, word, g[..., None] * weights[first + j].T[None])
            g_words[words == 0] = 0
            moved = np.flatnonzero(np.abs(g_words).sum(1))
            for column in (0, 1):
                rows = parts[words[moved], column]
                np.add.at(past[0], rows, g_words[moved] ** 2)
                np.add.at(embeddings, rows, -rate * g_words[moved] / np.sqrt(past[0][rows]))
            for value, grad, k in ((weights, g_weights, 1), (bias, g_bias, 2), (output, pooled.T @ error, 3)):
                past[k] += grad**2
                value -= rate * grad / np.sqrt(past[k])
            past[4] += error.sum() ** 2
            offset -= rate * error.sum() / np.sqrt(past[4])


def _blocks(arrays: list[np.ndarray]) -> np.ndarray:
    """The network's numbers in rows of one embedding's size, embeddings first."""
    rest = np.concatenate([a.ravel() for a in arrays[1:]])
    return np.concatenate([arrays[0], np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _arrays(blocks: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    """``_blocks`` undone, for arrays shaped ``like`` these."""
    rest, at, out = blocks[BUCKETS:].ravel(), 0, [blocks[:BUCKETS].copy()]
    for a in like[1:]:
        out.append(rest[at : at + a.size].reshape(a.shape).copy())
        at += a.size
    return out


def train(shares: DataFrame, totals: np.ndarray, epochs: int = 6, min_steps: int = 600) -> ToxicityModel:
    """Fit the network to all rows (doc_id, text, toxic) of ``shares``; ``totals`` counts them by label.

    Each partition trains a copy of its own. A round ends with the mean of all copies; of an embedding, only those that
    changed it count. Few documents are gone through more often, for ``min_steps`` updates of 32 texts in all.
    """
    context = shares.sparkSession.sparkContext
    found = shares.select("text", "toxic").mapInPandas(_word_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, found["bucket"]] = found[["clean", "toxic"]].to_numpy().T
    values = _start(counts, totals)
    past = [np.full_like(v, 0.1) for v in values]
    passes = -(-max(epochs, -(-32 * min_steps // int(totals.sum()))) // ROUNDS)
    columns = [f"v{i}" for i in range(2 * SIZE)]
    for number in range(ROUNDS):
        shared = context.broadcast((values, past))  # of fixed size, as is what a round returns

        def share(batches: Iterator[pd.DataFrame], number: int = number, shared=shared) -> Iterator[pd.DataFrame]:
            parts = [rows for rows in batches if len(rows)]
            if not parts:
                return
            rows = pd.concat(parts, ignore_index=True).sort_values("doc_id", ignore_index=True)
            own, squares = ([a.copy() for a in arrays] for arrays in shared.value)
            _train(own, squares, rows["text"].tolist(), rows["toxic"].to_numpy(np.float32), passes, number)
            blocks = np.concatenate([_blocks(own), _blocks(squares)], 1)
            changed = np.flatnonzero((blocks[:, SIZE:] != _blocks(shared.value[1])).any(1) | (np.arange(len(blocks)) >= BUCKETS))
            yield pd.DataFrame(blocks[changed], columns=columns).assign(block=changed)

        copies = shares.select("doc_id", "text", "toxic").mapInPandas(share, ", ".join(f"{c} float" for c in columns) + ", block long")
        mean = copies.groupBy("block").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toPandas()
        blocks = np.concatenate([_blocks(values), _blocks(past)], 1)
        blocks[mean["block"]] = mean[columns].to_numpy(np.float32)
        values, past = _arrays(blocks[:, :SIZE], values), _arrays(blocks[:, SIZE:], past)
        shared.unpersist()
    return ToxicityModel(*values[:4], float(values[4][0]))


class Scorer:
    """Scores texts with a model, keeping the filter responses of the words met so far."""

    def __init__(self, model: ToxicityModel, limit: int = 100_000):
        self.model, self.limit = model, limit
        self.reset()

    def reset(self) -> None:
        self.vocabulary = _Vocabulary()
        self.response = np.zeros((1 << 17, *self.model.filters.shape[::2]), np.float32)
        self.known = 1

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; a text without words gets the score of padding alone."""
        if len(self.vocabulary) > self.limit:
            self.reset()
        docs = [self.vocabulary.read(t) for t in texts]
        if new := self.vocabulary.words[self.known - 1 :]:
            model, stop = self.model, self.known + len(new)
            while stop > len(self.response):
                self.response = np.concatenate([self.response, np.zeros_like(self.response)])
            vectors = model.embeddings[_buckets(new, len(model.embeddings))].sum(1)
            self.response[self.known : stop] = np.einsum("vd,sdf->vsf", vectors, model.filters, optimize=True)
            self.known = stop
        starts = np.cumsum([0] + [len(d) for d in docs[:-1]])
        maps = _respond(self.response, np.concatenate(docs), starts, self.model.bias)
        pooled = np.concatenate([np.maximum(np.maximum.reduceat(m, starts), 0) for m in maps], 1)
        return 1 / (1 + np.exp(-np.clip((pooled @ self.model.output).astype(np.float64) + self.model.offset, -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _labelled(docs: DataFrame, labels: DataFrame, n_shares: int) -> DataFrame:
    """doc_id, text and toxic of each document with a label, dealt out over ``n_shares`` partitions by doc_id.

    Texts and labels meet in the share that trains on them, so a text is exchanged once. A join would choose another
    number of partitions.
    """
    texts = docs.select("doc_id", "text", F.lit(None).alias("toxic"))
    rows = texts.unionByName(labels.select("doc_id", F.lit(None).alias("text"), "toxic")).repartition(n_shares, "doc_id")
    found = rows.withColumn("labels", F.collect_list("toxic").over(Window.partitionBy("doc_id")))
    return found.where(F.col("toxic").isNull()).select("doc_id", "text", F.explode("labels").alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame, min_per_language: int = 20) -> ToxicityModel:
    """Train on all labelled documents that are not held out.

    A fifth of them is set apart. For each language with at least ``min_per_language`` toxic rows there, those rows
    only set its threshold, to the one with the best F1; the other languages use 0.3, and all their rows train. Null
    labels and unknown ids are ignored. Without documents of both labels, every score is the share of toxic ones.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    apart = F.crc32(F.concat(F.lit("check:"), F.col("doc_id").cast("string")).cast("binary")) % 5 == 0
    known = docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "text", "lang", apart.alias("apart"))
    lengths = known.select("doc_id", "lang", "apart", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    sizes = lengths.join(usable, "doc_id").groupBy("lang", "apart", "toxic").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).toPandas()
    judged = sizes[sizes["apart"] & (sizes["toxic"] == 1) & (sizes["n"] >= min_per_language) & sizes["lang"].notna()]["lang"].tolist()
    checks = F.col("apart") & F.coalesce(F.col("lang").isin(judged), F.lit(False))
    trains = sizes[~(sizes["apart"] & sizes["lang"].isin(judged))]
    totals = np.array([trains["n"][trains["toxic"] == label].sum() for label in (0, 1)], np.int64)
    if not totals.all():
        share = float(np.clip(totals[1] / max(totals.sum(), 1), 1e-6, 1 - 1e-6))
        empty = np.zeros((1, 1), np.float32)
        return ToxicityModel(empty, np.zeros((sum(WIDTHS), 1, 1), np.float32), np.zeros((len(WIDTHS), 1), np.float32), np.zeros(len(WIDTHS), np.float32), float(np.log(share / (1 - share))))
    n_shares = int(-(-trains["bytes"].sum() // SHARE_BYTES)) or 1
    shares = _labelled(known.where(~checks), usable, n_shares).persist(StorageLevel.DISK_ONLY)
    try:
        model = train(shares, totals)
    finally:
        shares.unpersist()
    if judged:
        scored = known.where(checks).select("doc_id", "lang", score(model).alias("score"))
        model.by_language = _thresholds(scored.join(usable, "doc_id"), model.threshold)
    return model


def _thresholds(scored: DataFrame, usual: float) -> dict[str, float]:
    """For each language of ``scored`` (lang, toxic, score), the threshold with the best F1; of several, the one nearest
    to ``usual``."""
    steps = np.linspace(0.1, 0.9, 81)
    reached = F.size(F.filter(F.array(*[F.lit(float(c)) for c in steps]), lambda c: c <= F.col("score")))
    counts = scored.groupBy("lang", "toxic", reached.alias("reached")).agg(F.count("*").alias("n")).toPandas()
    out = {}
    for lang, rows in counts.groupby("lang"):
        n = np.zeros((2, len(steps) + 1))
        np.add.at(n, (rows["toxic"].to_numpy(), rows["reached"].to_numpy()), rows["n"].to_numpy())
        above = n[:, ::-1].cumsum(1)[:, ::-1][:, 1:]  # rows of each label that score at least each step
        f1 = 2 * above[1] / (above.sum(0) + n[1].sum())
        best = steps[f1 == f1.max()]
        out[lang] = float(best[np.argmin(np.abs(best - usual))])
    return out


def score(model: ToxicityModel, text: str = "text") -> Column:
    """The model's score of a text column; null and empty texts are scored too."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # of fixed size: buckets times embedding size

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts, out, i = batch.tolist(), [], 0
            while i < len(texts):
                j, size = i, 0
                while j < len(texts) and (j == i or size < 1 << 20):
                    size += len(texts[j] or "")
                    j += 1
                out.append(scorer(texts[i:j]))
                i = j
            yield pd.Series(np.concatenate([np.empty(0), *out]))

    return run(F.col(text))


def language_threshold(model: ToxicityModel) -> Column:
    """Each row's threshold by its ``lang``."""
    value = F.lit(model.threshold)
    for lang, threshold in model.by_language.items():
        value = F.when(F.col("lang") == lang, threshold).otherwise(value)
    return value


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity with a network trained on the labelled ones that are not held out."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    model = fit(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", "lang", score(model).alias("score"))
    toxic = (F.col("score") >= model.threshold).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxic.alias("predicted"), language_threshold(model).alias("language_threshold"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below their language's threshold, with all their columns."""
    model = fit(docs, labels)
    scored = docs.select(F.struct("*").alias("document"), F.col("lang"), score(model).alias("score"))
    return scored.where(F.col("score") < language_threshold(model)).select("document.*")
