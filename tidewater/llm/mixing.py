"""Choose documents so that domains, languages and sources reach target shares of the tokens.

The sources form a tree. A token budget is handed down from the root by the children's weights. A branch that
can't fill its share, even by repeating documents for the permitted number of epochs, leaves the shortage to
its siblings; only what they can't use either reaches the branches above. Every leaf then reads whole epochs
of its documents and, of one more epoch in seeded random order, the prefix that fills its budget.

Only the tree (one row per leaf) reaches the driver. The prefix is found from token sums over slices of the
random order and an ordered pass over the one slice in which it ends, so no task orders a whole source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import stored
from tidewater.sources.tables import read_table

SLICES = 4096


@dataclass(frozen=True)
class Mixture:
    """Target shares. ``weights`` names branches by their path, as in {("long", "de"): 2.0}; a branch without
    an entry weighs its tokens to the power ``temper``, which lifts small branches. ``share`` is the budget
    relative to all tokens, ``epochs`` how often a document may be used."""

    weights: dict[tuple, float] = field(default_factory=dict)
    temper: float = 0.7
    share: float = 1.0
    epochs: int = 2
    seed: int = 17


def divide(budget: float, weights: dict, limits: dict) -> dict:
    """Split ``budget`` by weight with no part above its limit; a shortage goes to the others by weight."""
    given, open_, left = {}, dict(weights), budget
    while open_:
        total = sum(open_.values())
        full = [k for k, w in open_.items() if total <= 0 or left * w / total >= limits[k]]
        if total <= 0 or not full:
            return given | {k: left * w / total if total > 0 else 0.0 for k, w in open_.items()}
        for k in full:
            given[k] = float(limits[k])
            del open_[k]
        left = max(0.0, budget - sum(given.values()))
    return given


def budgets(tokens: dict[tuple, int], mixture: Mixture) -> dict[tuple, float]:
    """Token budget of every leaf; ``tokens`` gives the tokens that each leaf's path holds."""

    def share_out(prefix: tuple, leaves: dict[tuple, int], budget: float) -> dict[tuple, float]:
        if len(leaves) == 1 and prefix in leaves:
            return {prefix: budget}
        children: dict[tuple, dict] = {}
        for path, n in leaves.items():
            children.setdefault(path[: len(prefix) + 1], {})[path] = n
        held = {child: sum(own.values()) for child, own in children.items()}
        weights = {child: mixture.weights.get(child, float(n) ** mixture.temper if n else 0.0) for child, n in held.items()}
        parts = divide(budget, weights, {child: n * mixture.epochs for child, n in held.items()})
        return {path: b for child, own in children.items() for path, b in share_out(child, own, parts[child]).items()}

    return share_out((), tokens, mixture.share * sum(tokens.values())) if tokens else {}


def _marks(levels: dict[str, Column], mixture: Mixture) -> list[Column]:
    order = F.xxhash64(F.lit(mixture.seed), F.col("doc_id"))
    leaf = F.to_json(F.struct(*[c.cast("string").alias(k) for k, c in levels.items()]), {"ignoreNullFields": "false"})
    return [leaf.alias("__leaf"), order.alias("__order")]


def cuts(docs: DataFrame, levels: dict[str, Column], mixture: Mixture, tokens: Column) -> DataFrame:
    """Per leaf: whole epochs, and the last place in the random order that one more epoch includes."""
    names = list(levels)
    rows = docs.select(*[c.cast("string").alias(k) for k, c in levels.items()], *_marks(levels, mixture), tokens.cast("long").alias("n"))
    rows = stored(rows.withColumn("slice", F.shiftrightunsigned("__order", 52)), "mix_tokens")
    totals = rows.groupBy("__leaf", *names).agg(F.sum("n").alias("n")).collect()
    held = {tuple(r[k] for k in names): r["n"] for r in totals}
    leaves = {tuple(r[k] for k in names): r["__leaf"] for r in totals}
    plan = []
    for path, budget in budgets(held, mixture).items():
        whole = min(int(budget // held[path]), mixture.epochs) if held[path] else 1
        plan.append((leaves[path], whole, float(budget - whole * held[path]) if held[path] and whole < mixture.epochs else 0.0))
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "__leaf string, whole int, rest double"))  # a row per leaf
    # The order is unsigned, as its slices are.
    rising = F.col("__order").bitwiseXOR(F.lit(-(1 << 63)))
    upto = F.sum("n").over(Window.partitionBy("__leaf").orderBy("slice"))
    slices = rows.groupBy("__leaf", "slice").agg(F.sum("n").alias("n")).withColumn("upto", upto)
    ends = slices.join(plan, "__leaf").where("rest > 0 AND upto >= rest AND upto - n < rest").select("__leaf", "slice", "rest", (F.col("upto") - F.col("n")).alias("before"))
    last = rows.join(F.broadcast(ends), ["__leaf", "slice"]).withColumn("rising", rising)
    upto = F.sum("n").over(Window.partitionBy("__leaf").orderBy("rising").rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("upto", F.coalesce(upto, F.lit(0)) + F.col("before")).where("upto < rest").groupBy("__leaf").agg(F.max("rising").alias("last"))
    return stored(plan.join(last, "__leaf", "left").select("__leaf", "whole", "last"), "mix_cuts")


def words(column: str = "text") -> Column:
    """The number of words of a text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count(column, F.lit(r"\S+")), F.lit(0))


def mix(docs: DataFrame, levels: dict[str, Column], mixture: Mixture = Mixture(), tokens: Column | None = None) -> DataFrame:
    """(document, copies): every chosen row of ``docs`` as a struct, and how often the mixture uses it.

    ``levels`` names the tree's levels from the top and gives each row's branch; null is a branch of its own.
    Documents without tokens cost nothing and are kept once where their leaf holds no tokens at all, else as
    the order falls. Rows that repeat a doc_id are chosen together. An empty table gives no rows.
    """
    ends = cuts(docs, levels, mixture, words() if tokens is None else tokens)
    rows = docs.select(F.struct("*").alias("document"), *_marks(levels, mixture))
    more = F.coalesce(F.col("__order").bitwiseXOR(F.lit(-(1 << 63))) <= F.col("last"), F.lit(False)).cast("int")
    return rows.join(F.broadcast(ends), "__leaf").select("document", (F.col("whole") + more).alias("copies")).where("copies > 0")


def corpus_tree() -> dict[str, Column]:
    """Domain (long or short texts), language and source of a document."""
    return {"domain": F.when(F.length("text") >= 2000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose from all documents so that small domains, languages and sources weigh more than they hold."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    chosen = mix(docs.withColumns({k: v for k, v in corpus_tree().items() if k == "domain"}).withColumn("n_words", words()), corpus_tree(), tokens=F.col("n_words"))
    return chosen.select("document.doc_id", "document.domain", "document.lang", "document.source", "document.n_words", "copies")
